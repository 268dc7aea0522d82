SELECT 'sex female/male' AS comparison, 100.0 * avg(survived) FILTER (WHERE sex = 'female') AS rate_a,
       100.0 * avg(survived) FILTER (WHERE sex = 'male') AS rate_b,
       (100.0 * avg(survived) FILTER (WHERE sex = 'female')) / nullif(100.0 * avg(survived) FILTER (WHERE sex = 'male'), 0) AS ratio
FROM passengers
UNION ALL
SELECT 'pclass 1/3', 100.0 * avg(survived) FILTER (WHERE pclass = 1), 100.0 * avg(survived) FILTER (WHERE pclass = 3),
       (100.0 * avg(survived) FILTER (WHERE pclass = 1)) / nullif(100.0 * avg(survived) FILTER (WHERE pclass = 3), 0)
FROM passengers
