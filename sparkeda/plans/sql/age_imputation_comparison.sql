WITH p AS (SELECT pclass, CASE WHEN NOT isnan(age) THEN age END AS age FROM passengers),
filled AS (
    SELECT age AS none, coalesce(age, median(age) OVER (PARTITION BY pclass)) AS class_median, coalesce(age, median(age) OVER ()) AS overall_median FROM p
),
v AS (SELECT strategy, x, stored FROM (SELECT *, (none IS NOT NULL)::INT AS stored FROM filled) UNPIVOT (x FOR strategy IN (none, class_median, overall_median))),
upto AS (
    SELECT strategy, count(*) OVER w / count(*) OVER g AS a, sum(stored) OVER w / sum(stored) OVER g AS b
    FROM v WINDOW w AS (PARTITION BY strategy ORDER BY x), g AS (PARTITION BY strategy)
),
gaps AS (SELECT strategy, max(abs(a - b)) AS distance FROM upto GROUP BY strategy),
stats AS (
    SELECT strategy, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75
    FROM v GROUP BY strategy
)
SELECT strategy, coalesce(n, 0) AS n, mean, std, q25, median, q75, distance
FROM (SELECT unnest(['none', 'class_median', 'overall_median']) AS strategy) LEFT JOIN stats USING (strategy) LEFT JOIN gaps USING (strategy)
