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
s AS (SELECT "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
         CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew,
         CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(x) END AS kurt
  FROM l GROUP BY "column"),
f AS (SELECT "column", mean, q50 AS median,
             CASE WHEN mean = 0 THEN 0 ELSE abs(mean - q50) / abs(mean) END AS gap,
             CASE WHEN mean = 0 THEN 0 ELSE std / mean END AS cv, skew, kurt AS kurtosis FROM s)
SELECT "column", mean, median, gap, cv, skew, kurtosis,
       coalesce(gap > 0.1, false) AS gap_flag, coalesce(cv > 1, false) AS cv_flag,
       coalesce(abs(skew) > 1, false) AS skew_flag, coalesce(kurtosis > 3, false) AS tail_flag
FROM f
