WITH d AS (SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) AS duplicates FROM passengers)
SELECT rows::BIGINT AS rows, duplicates::BIGINT AS duplicates, round_even(100.0 * duplicates / rows * 10000, 0) / 10000 AS pct FROM d
