WITH l AS (SELECT 'nameOrig' AS variable, CAST(nameOrig AS VARCHAR) AS value FROM transfers WHERE nameOrig IS NOT NULL
  UNION ALL SELECT 'nameDest' AS variable, CAST(nameDest AS VARCHAR) AS value FROM transfers WHERE nameDest IS NOT NULL),
c AS (SELECT variable, value, count(*) AS count FROM l GROUP BY variable, value),
r AS (SELECT *, row_number() OVER (PARTITION BY variable ORDER BY count DESC, value COLLATE "C") AS rank FROM c),
k AS (SELECT * FROM r WHERE rank <= 10)
SELECT variable, rank::INTEGER AS rank, value, count::BIGINT AS count,
       100.0 * sum(count) OVER (PARTITION BY variable) / (SELECT count(*) FROM transfers) AS coverage FROM k
