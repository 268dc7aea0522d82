WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers)
SELECT 'amount' AS "column", (count(*) FILTER (WHERE amount < 0))::BIGINT AS negatives FROM t
UNION ALL SELECT 'oldbalanceOrg' AS "column", (count(*) FILTER (WHERE oldbalanceOrg < 0))::BIGINT AS negatives FROM t
UNION ALL SELECT 'newbalanceOrig' AS "column", (count(*) FILTER (WHERE newbalanceOrig < 0))::BIGINT AS negatives FROM t
UNION ALL SELECT 'oldbalanceDest' AS "column", (count(*) FILTER (WHERE oldbalanceDest < 0))::BIGINT AS negatives FROM t
UNION ALL SELECT 'newbalanceDest' AS "column", (count(*) FILTER (WHERE newbalanceDest < 0))::BIGINT AS negatives FROM t
