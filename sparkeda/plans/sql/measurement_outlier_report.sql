WITH m AS (SELECT sample_id, CAST(measurements[1] AS DOUBLE) AS sepal_length, CAST(measurements[2] AS DOUBLE) AS sepal_width, CAST(measurements[3] AS DOUBLE) AS petal_length, CAST(measurements[4] AS DOUBLE) AS petal_width,
             coalesce(s.name, CAST(target AS VARCHAR)) AS species
      FROM flower_samples f LEFT JOIN species_codes s ON f.target = s.code), l AS (SELECT species, 'sepal_length' AS variable, sepal_length AS x FROM m UNION ALL SELECT species, 'sepal_width' AS variable, sepal_width AS x FROM m UNION ALL SELECT species, 'petal_length' AS variable, petal_length AS x FROM m UNION ALL SELECT species, 'petal_width' AS variable, petal_width AS x FROM m),
q AS (SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, max(x) AS mx FROM l GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.variable, q1, q3, lower, upper, (count(*) FILTER (WHERE x < lower OR x > upper))::BIGINT AS outliers,
       round_even(100.0 * count(*) FILTER (WHERE x < lower OR x > upper) / (SELECT count(*) FROM flower_samples) * 100, 0) / 100 AS pct, mx AS max
FROM f JOIN l USING (variable) GROUP BY f.variable, q1, q3, lower, upper, mx
