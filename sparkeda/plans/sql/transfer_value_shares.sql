WITH l AS (SELECT 'type' AS variable, CAST(type AS VARCHAR) AS value FROM transfers WHERE type IS NOT NULL
  UNION ALL SELECT 'isFraud' AS variable, CAST(isFraud AS VARCHAR) AS value FROM transfers WHERE isFraud IS NOT NULL
  UNION ALL SELECT 'isFlaggedFraud' AS variable, CAST(isFlaggedFraud AS VARCHAR) AS value FROM transfers WHERE isFlaggedFraud IS NOT NULL),
c AS (SELECT variable, value, count(*) AS count FROM l GROUP BY variable, value)
SELECT variable, value, count::BIGINT AS count,
       round_even(100.0 * count / sum(count) OVER (PARTITION BY variable) * 10000, 0) / 10000 AS share FROM c
