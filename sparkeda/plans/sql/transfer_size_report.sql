WITH s AS (SELECT 'txn_id' AS "column", (count(txn_id) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'step' AS "column", (count(step) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'type' AS "column", coalesce(sum(octet_length(encode(type))), 0)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'amount' AS "column", (count(amount) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'nameOrig' AS "column", coalesce(sum(octet_length(encode(nameOrig))), 0)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'oldbalanceOrg' AS "column", (count(oldbalanceOrg) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'newbalanceOrig' AS "column", (count(newbalanceOrig) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'nameDest' AS "column", coalesce(sum(octet_length(encode(nameDest))), 0)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'oldbalanceDest' AS "column", (count(oldbalanceDest) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'newbalanceDest' AS "column", (count(newbalanceDest) * 8)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'isFraud' AS "column", (count(isFraud) * 1)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'isFlaggedFraud' AS "column", (count(isFlaggedFraud) * 1)::BIGINT AS bytes FROM transfers
  UNION ALL SELECT 'loaded_at' AS "column", (count(loaded_at) * 8)::BIGINT AS bytes FROM transfers)
SELECT "column", bytes FROM s UNION ALL SELECT 'TOTAL', sum(bytes)::BIGINT FROM s
