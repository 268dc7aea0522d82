WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers)
SELECT 1::INTEGER AS position, 'txn_id' AS "column", 'bigint' AS data_type, round_even(100.0 * count(*) FILTER (WHERE txn_id IS NULL) / count(*) * 100, 0) / 100 AS null_pct, ((SELECT count(*) FROM transfers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)))::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 2::INTEGER AS position, 'step' AS "column", 'bigint' AS data_type, round_even(100.0 * count(*) FILTER (WHERE step IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 3::INTEGER AS position, 'type' AS "column", 'string' AS data_type, round_even(100.0 * count(*) FILTER (WHERE type IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 4::INTEGER AS position, 'amount' AS "column", 'double' AS data_type, round_even(100.0 * count(*) FILTER (WHERE amount IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (count(*) FILTER (WHERE amount < 0))::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 5::INTEGER AS position, 'nameOrig' AS "column", 'string' AS data_type, round_even(100.0 * count(*) FILTER (WHERE nameOrig IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 6::INTEGER AS position, 'oldbalanceOrg' AS "column", 'double' AS data_type, round_even(100.0 * count(*) FILTER (WHERE oldbalanceOrg IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (count(*) FILTER (WHERE oldbalanceOrg < 0))::BIGINT AS negatives, (count(*) FILTER (WHERE abs(oldbalanceOrg - newbalanceOrig - amount) > 1))::BIGINT AS mismatches FROM t
UNION ALL SELECT 7::INTEGER AS position, 'newbalanceOrig' AS "column", 'double' AS data_type, round_even(100.0 * count(*) FILTER (WHERE newbalanceOrig IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (count(*) FILTER (WHERE newbalanceOrig < 0))::BIGINT AS negatives, (count(*) FILTER (WHERE abs(oldbalanceOrg - newbalanceOrig - amount) > 1))::BIGINT AS mismatches FROM t
UNION ALL SELECT 8::INTEGER AS position, 'nameDest' AS "column", 'string' AS data_type, round_even(100.0 * count(*) FILTER (WHERE nameDest IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 9::INTEGER AS position, 'oldbalanceDest' AS "column", 'double' AS data_type, round_even(100.0 * count(*) FILTER (WHERE oldbalanceDest IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (count(*) FILTER (WHERE oldbalanceDest < 0))::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 10::INTEGER AS position, 'newbalanceDest' AS "column", 'double' AS data_type, round_even(100.0 * count(*) FILTER (WHERE newbalanceDest IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (count(*) FILTER (WHERE newbalanceDest < 0))::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 11::INTEGER AS position, 'isFraud' AS "column", 'tinyint' AS data_type, round_even(100.0 * count(*) FILTER (WHERE isFraud IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 12::INTEGER AS position, 'isFlaggedFraud' AS "column", 'tinyint' AS data_type, round_even(100.0 * count(*) FILTER (WHERE isFlaggedFraud IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
UNION ALL SELECT 13::INTEGER AS position, 'loaded_at' AS "column", 'timestamp' AS data_type, round_even(100.0 * count(*) FILTER (WHERE loaded_at IS NULL) / count(*) * 100, 0) / 100 AS null_pct, (NULL)::BIGINT AS duplicates, (NULL)::BIGINT AS negatives, (NULL)::BIGINT AS mismatches FROM t
