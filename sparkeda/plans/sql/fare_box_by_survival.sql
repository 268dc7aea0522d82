WITH i AS (SELECT survived, coalesce(fare, (SELECT quantile_cont(fare, 0.5) FROM passengers)) AS fare FROM passengers),
q AS (SELECT survived, count(fare) AS n, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3 FROM i GROUP BY survived),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT survived, n, q1, median, q3, lower, upper,
       min(fare) FILTER (WHERE fare >= lower) AS whisker_low, max(fare) FILTER (WHERE fare <= upper) AS whisker_high,
       count(*) FILTER (WHERE fare < lower OR fare > upper) AS outliers
FROM f JOIN i USING (survived) GROUP BY ALL
