SELECT (row_number() OVER (ORDER BY txn_id))::INTEGER AS rank, * FROM (SELECT * FROM transfers ORDER BY txn_id LIMIT 5)
