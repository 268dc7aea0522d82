WITH c AS (SELECT type AS value, count(*) AS count FROM transfers WHERE type IS NOT NULL GROUP BY type),
s AS (SELECT value, count, round_even(100.0 * count / sum(count) OVER () * 100, 0) / 100 AS share FROM c)
SELECT value, count::BIGINT AS count, share FROM s WHERE share < 1
