WITH q AS (SELECT pclass, count(fare) AS n, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3
           FROM passengers WHERE fare IS NOT NULL GROUP BY pclass),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.pclass, n::BIGINT AS n, q1, median, q3, lower, upper,
       min(fare) FILTER (WHERE fare >= lower) AS whisker_low, max(fare) FILTER (WHERE fare <= upper) AS whisker_high,
       (count(*) FILTER (WHERE fare < lower OR fare > upper))::BIGINT AS outliers
FROM f JOIN passengers p ON p.pclass = f.pclass AND p.fare IS NOT NULL
GROUP BY f.pclass, n, q1, median, q3, lower, upper
