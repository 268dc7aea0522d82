SELECT * FROM (SELECT DISTINCT * FROM transfers) WHERE coalesce(NOT isnan(amount) AND amount >= 0, false) AND coalesce(NOT isnan(oldbalanceOrg) AND oldbalanceOrg >= 0, false) AND coalesce(NOT isnan(newbalanceOrig) AND newbalanceOrig >= 0, false) AND coalesce(NOT isnan(oldbalanceDest) AND oldbalanceDest >= 0, false) AND coalesce(NOT isnan(newbalanceDest) AND newbalanceDest >= 0, false)
