WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers),
l AS (SELECT 'step' AS "column", CAST(step AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'amount' AS "column", CAST(amount AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'oldbalanceOrg' AS "column", CAST(oldbalanceOrg AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'newbalanceOrig' AS "column", CAST(newbalanceOrig AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'oldbalanceDest' AS "column", CAST(oldbalanceDest AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'newbalanceDest' AS "column", CAST(newbalanceDest AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'isFraud' AS "column", CAST(isFraud AS DOUBLE) AS x FROM t
  UNION ALL SELECT 'isFlaggedFraud' AS "column", CAST(isFlaggedFraud AS DOUBLE) AS x FROM t),
s AS (SELECT "column", stddev_samp(x) / nullif(avg(x), 0) AS cv FROM l GROUP BY "column"),
r AS (SELECT (row_number() OVER (ORDER BY cv DESC, "column"))::INTEGER AS rank, "column", cv FROM s WHERE cv IS NOT NULL)
SELECT rank, "column", cv FROM r WHERE rank <= 3
