WITH m AS (SELECT sample_id, CAST(measurements[1] AS DOUBLE) AS sepal_length, CAST(measurements[2] AS DOUBLE) AS sepal_width, CAST(measurements[3] AS DOUBLE) AS petal_length, CAST(measurements[4] AS DOUBLE) AS petal_width,
             coalesce(s.name, CAST(target AS VARCHAR)) AS species
      FROM flower_samples f LEFT JOIN species_codes s ON f.target = s.code), l AS (SELECT species, 'sepal_length' AS variable, sepal_length AS x FROM m UNION ALL SELECT species, 'sepal_width' AS variable, sepal_width AS x FROM m UNION ALL SELECT species, 'petal_length' AS variable, petal_length AS x FROM m UNION ALL SELECT species, 'petal_width' AS variable, petal_width AS x FROM m),
q AS (SELECT species, variable, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM l WHERE x IS NOT NULL GROUP BY species, variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.species, f.variable, n::BIGINT AS n, q1, median, q3, lower, upper,
       min(x) FILTER (WHERE x >= lower) AS whisker_low, max(x) FILTER (WHERE x <= upper) AS whisker_high,
       (count(*) FILTER (WHERE x < lower OR x > upper))::BIGINT AS outliers
FROM f JOIN l ON f.species IS NOT DISTINCT FROM l.species AND f.variable = l.variable AND l.x IS NOT NULL
GROUP BY f.species, f.variable, n, q1, median, q3, lower, upper
