WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers),
n AS (SELECT 'txn_id' AS "column", count(*) FILTER (WHERE txn_id IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'step' AS "column", count(*) FILTER (WHERE step IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'type' AS "column", count(*) FILTER (WHERE type IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'amount' AS "column", count(*) FILTER (WHERE amount IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'nameOrig' AS "column", count(*) FILTER (WHERE nameOrig IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'oldbalanceOrg' AS "column", count(*) FILTER (WHERE oldbalanceOrg IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'newbalanceOrig' AS "column", count(*) FILTER (WHERE newbalanceOrig IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'nameDest' AS "column", count(*) FILTER (WHERE nameDest IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'oldbalanceDest' AS "column", count(*) FILTER (WHERE oldbalanceDest IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'newbalanceDest' AS "column", count(*) FILTER (WHERE newbalanceDest IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'isFraud' AS "column", count(*) FILTER (WHERE isFraud IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'isFlaggedFraud' AS "column", count(*) FILTER (WHERE isFlaggedFraud IS NULL) AS nulls, count(*) AS rows FROM t
  UNION ALL SELECT 'loaded_at' AS "column", count(*) FILTER (WHERE loaded_at IS NULL) AS nulls, count(*) AS rows FROM t)
SELECT (row_number() OVER (ORDER BY nulls DESC, "column"))::INTEGER AS rank, "column", nulls::BIGINT AS nulls,
       round_even(100.0 * nulls / rows * 100, 0) / 100 AS pct
FROM n WHERE nulls > 0
