WITH l AS (SELECT 'type' AS variable, CAST(type AS VARCHAR) AS value FROM transfers WHERE type IS NOT NULL
  UNION ALL SELECT 'nameOrig' AS variable, CAST(nameOrig AS VARCHAR) AS value FROM transfers WHERE nameOrig IS NOT NULL
  UNION ALL SELECT 'nameDest' AS variable, CAST(nameDest AS VARCHAR) AS value FROM transfers WHERE nameDest IS NOT NULL
  UNION ALL SELECT 'isFraud' AS variable, CAST(isFraud AS VARCHAR) AS value FROM transfers WHERE isFraud IS NOT NULL),
c AS (SELECT variable, value, count(*) AS count FROM l GROUP BY variable, value),
r AS (SELECT *, row_number() OVER (PARTITION BY variable ORDER BY count DESC, value COLLATE "C") AS rk,
             sum(count) OVER (PARTITION BY variable) AS total FROM c)
SELECT variable, value AS top, count::BIGINT AS count, 100.0 * count / total AS share, 100.0 * count / total > 50 AS dominant
FROM r WHERE rk = 1
