SELECT DISTINCT * FROM transfers
