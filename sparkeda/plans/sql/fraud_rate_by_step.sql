WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers)
SELECT step, count(*)::BIGINT AS rows, sum(isFraud)::BIGINT AS frauds, 100.0 * sum(isFraud) / count(*) AS fraud_rate, sum(amount) AS amount_total
FROM t GROUP BY step
