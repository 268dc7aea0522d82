WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers)
SELECT 1::INTEGER AS position, 'txn_id' AS "column", 'bigint' AS data_type, count(txn_id)::BIGINT AS non_null FROM t
UNION ALL SELECT 2::INTEGER AS position, 'step' AS "column", 'bigint' AS data_type, count(step)::BIGINT AS non_null FROM t
UNION ALL SELECT 3::INTEGER AS position, 'type' AS "column", 'string' AS data_type, count(type)::BIGINT AS non_null FROM t
UNION ALL SELECT 4::INTEGER AS position, 'amount' AS "column", 'double' AS data_type, count(amount)::BIGINT AS non_null FROM t
UNION ALL SELECT 5::INTEGER AS position, 'nameOrig' AS "column", 'string' AS data_type, count(nameOrig)::BIGINT AS non_null FROM t
UNION ALL SELECT 6::INTEGER AS position, 'oldbalanceOrg' AS "column", 'double' AS data_type, count(oldbalanceOrg)::BIGINT AS non_null FROM t
UNION ALL SELECT 7::INTEGER AS position, 'newbalanceOrig' AS "column", 'double' AS data_type, count(newbalanceOrig)::BIGINT AS non_null FROM t
UNION ALL SELECT 8::INTEGER AS position, 'nameDest' AS "column", 'string' AS data_type, count(nameDest)::BIGINT AS non_null FROM t
UNION ALL SELECT 9::INTEGER AS position, 'oldbalanceDest' AS "column", 'double' AS data_type, count(oldbalanceDest)::BIGINT AS non_null FROM t
UNION ALL SELECT 10::INTEGER AS position, 'newbalanceDest' AS "column", 'double' AS data_type, count(newbalanceDest)::BIGINT AS non_null FROM t
UNION ALL SELECT 11::INTEGER AS position, 'isFraud' AS "column", 'tinyint' AS data_type, count(isFraud)::BIGINT AS non_null FROM t
UNION ALL SELECT 12::INTEGER AS position, 'isFlaggedFraud' AS "column", 'tinyint' AS data_type, count(isFlaggedFraud)::BIGINT AS non_null FROM t
UNION ALL SELECT 13::INTEGER AS position, 'loaded_at' AS "column", 'timestamp' AS data_type, count(loaded_at)::BIGINT AS non_null FROM t
