WITH l AS (SELECT 'type' AS "column", CAST(type AS VARCHAR) AS value FROM transfers WHERE type IS NOT NULL
  UNION ALL SELECT 'nameOrig' AS "column", CAST(nameOrig AS VARCHAR) AS value FROM transfers WHERE nameOrig IS NOT NULL
  UNION ALL SELECT 'nameDest' AS "column", CAST(nameDest AS VARCHAR) AS value FROM transfers WHERE nameDest IS NOT NULL),
c AS (SELECT "column", value, count(*) AS count FROM l GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value COLLATE "C") AS rank,
             count(*) OVER (PARTITION BY "column") AS distinct_n, sum(count) OVER (PARTITION BY "column") AS non_null FROM c),
n AS (SELECT count(*) AS rows FROM transfers),
lo AS (SELECT "column", distinct_n, rank, value, count, round_even(100.0 * count / non_null * 100, 0) / 100 AS share,
              round_even(100.0 * count / non_null * 100, 0) / 100 < 1 AS rare, NULL::DOUBLE AS coverage
       FROM r WHERE distinct_n <= 100),
hi AS (SELECT "column", distinct_n, rank, value, count, round_even(100.0 * count / rows * 100, 0) / 100 AS share, NULL::BOOLEAN AS rare,
              round_even(100.0 * sum(count) OVER (PARTITION BY "column") / rows * 100, 0) / 100 AS coverage
       FROM r, n WHERE distinct_n > 100 AND rank <= 10)
SELECT "column", distinct_n::BIGINT AS distinct, rank::BIGINT AS rank, value, count::BIGINT AS count, share, rare, coverage FROM lo
UNION ALL SELECT "column", distinct_n::BIGINT, rank::BIGINT, value, count::BIGINT, share, rare, coverage FROM hi
