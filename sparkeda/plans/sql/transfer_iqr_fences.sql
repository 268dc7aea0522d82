WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers),
l AS (SELECT 'amount' AS "column", CAST(amount AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'oldbalanceOrg' AS "column", CAST(oldbalanceOrg AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'newbalanceOrig' AS "column", CAST(newbalanceOrig AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'oldbalanceDest' AS "column", CAST(oldbalanceDest AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'newbalanceDest' AS "column", CAST(newbalanceDest AS DOUBLE) AS x FROM t),
q AS (SELECT "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM l GROUP BY "column")
SELECT "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
