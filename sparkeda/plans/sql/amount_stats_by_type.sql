WITH t AS (
  SELECT txn_id, step, type,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig,
         CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
         CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END AS newbalanceOrig, nameDest,
         CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
         CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END AS newbalanceDest,
         isFraud, isFlaggedFraud, loaded_at
  FROM transfers)
SELECT type, count(amount)::BIGINT AS count, round_even((avg(amount)) * 100, 0) / 100 AS mean, round_even((stddev_samp(amount)) * 100, 0) / 100 AS std,
       round_even((min(amount)) * 100, 0) / 100 AS min, round_even((max(amount)) * 100, 0) / 100 AS max
FROM t WHERE type IS NOT NULL GROUP BY type
