SELECT * FROM transfers WHERE coalesce(type IN ('TRANSFER', 'CASH_OUT') AND amount > oldbalanceOrg AND oldbalanceOrg > 0, false)
