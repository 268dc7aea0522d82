WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers),
c AS (SELECT * FROM (SELECT DISTINCT * FROM t) WHERE coalesce(amount >= 0, false) AND coalesce(oldbalanceOrg >= 0, false) AND coalesce(newbalanceOrig >= 0, false) AND coalesce(oldbalanceDest >= 0, false) AND coalesce(newbalanceDest >= 0, false))
SELECT 'raw' AS stage, count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)))::BIGINT AS duplicates,
       (count(*) FILTER (WHERE txn_id IS NULL) + count(*) FILTER (WHERE step IS NULL) + count(*) FILTER (WHERE type IS NULL) + count(*) FILTER (WHERE amount IS NULL) + count(*) FILTER (WHERE nameOrig IS NULL) + count(*) FILTER (WHERE oldbalanceOrg IS NULL) + count(*) FILTER (WHERE newbalanceOrig IS NULL) + count(*) FILTER (WHERE nameDest IS NULL) + count(*) FILTER (WHERE oldbalanceDest IS NULL) + count(*) FILTER (WHERE newbalanceDest IS NULL) + count(*) FILTER (WHERE isFraud IS NULL) + count(*) FILTER (WHERE isFlaggedFraud IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE amount < 0 OR oldbalanceOrg < 0 OR newbalanceOrig < 0 OR oldbalanceDest < 0 OR newbalanceDest < 0))::BIGINT AS negative_rows,
       (count(*) FILTER (WHERE abs(oldbalanceOrg - newbalanceOrig - amount) > 1))::BIGINT AS mismatches
FROM t
UNION ALL
SELECT 'clean' AS stage, count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)))::BIGINT AS duplicates,
       (count(*) FILTER (WHERE txn_id IS NULL) + count(*) FILTER (WHERE step IS NULL) + count(*) FILTER (WHERE type IS NULL) + count(*) FILTER (WHERE amount IS NULL) + count(*) FILTER (WHERE nameOrig IS NULL) + count(*) FILTER (WHERE oldbalanceOrg IS NULL) + count(*) FILTER (WHERE newbalanceOrig IS NULL) + count(*) FILTER (WHERE nameDest IS NULL) + count(*) FILTER (WHERE oldbalanceDest IS NULL) + count(*) FILTER (WHERE newbalanceDest IS NULL) + count(*) FILTER (WHERE isFraud IS NULL) + count(*) FILTER (WHERE isFlaggedFraud IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL))::BIGINT AS null_cells,
       (count(*) FILTER (WHERE amount < 0 OR oldbalanceOrg < 0 OR newbalanceOrig < 0 OR oldbalanceDest < 0 OR newbalanceDest < 0))::BIGINT AS negative_rows,
       (count(*) FILTER (WHERE abs(oldbalanceOrg - newbalanceOrig - amount) > 1))::BIGINT AS mismatches
FROM c
