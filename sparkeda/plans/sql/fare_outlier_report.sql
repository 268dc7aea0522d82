WITH i AS (SELECT coalesce(fare, (SELECT quantile_cont(fare, 0.5) FROM passengers)) AS fare FROM passengers),
q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3, max(fare) AS mx, count(*) AS rows FROM i)
SELECT q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper, (SELECT count(*) FROM i WHERE fare > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       round_even(100.0 * (SELECT count(*) FROM i WHERE fare > q3 + 1.5 * (q3 - q1)) / rows * 10, 0) / 10 AS pct, mx AS max FROM q
