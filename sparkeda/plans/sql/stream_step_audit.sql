WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM (SELECT DISTINCT * FROM transfers))
SELECT step, count(*)::BIGINT AS rows, sum(isFraud)::BIGINT AS frauds,
       (count(*) FILTER (WHERE amount < 0))::BIGINT AS negative_amount,
       (count(*) FILTER (WHERE oldbalanceOrg < 0 OR newbalanceOrig < 0 OR oldbalanceDest < 0 OR newbalanceDest < 0))::BIGINT AS negative_balance,
       (count(*) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > oldbalanceOrg AND oldbalanceOrg > 0))::BIGINT AS overdraft,
       (count(*) FILTER (WHERE abs(oldbalanceOrg - newbalanceOrig - amount) > 1))::BIGINT AS mismatches
FROM t GROUP BY step
