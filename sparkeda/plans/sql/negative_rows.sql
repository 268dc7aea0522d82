SELECT * FROM transfers WHERE coalesce(amount < 0, false) OR coalesce(oldbalanceOrg < 0, false) OR coalesce(newbalanceOrig < 0, false) OR coalesce(oldbalanceDest < 0, false) OR coalesce(newbalanceDest < 0, false)
