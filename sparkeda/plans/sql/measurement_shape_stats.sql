WITH m AS (SELECT sample_id, CAST(measurements[1] AS DOUBLE) AS sepal_length, CAST(measurements[2] AS DOUBLE) AS sepal_width, CAST(measurements[3] AS DOUBLE) AS petal_length, CAST(measurements[4] AS DOUBLE) AS petal_width,
             coalesce(s.name, CAST(target AS VARCHAR)) AS species
      FROM flower_samples f LEFT JOIN species_codes s ON f.target = s.code), l AS (SELECT species, 'sepal_length' AS variable, sepal_length AS x FROM m UNION ALL SELECT species, 'sepal_width' AS variable, sepal_width AS x FROM m UNION ALL SELECT species, 'petal_length' AS variable, petal_length AS x FROM m UNION ALL SELECT species, 'petal_width' AS variable, petal_width AS x FROM m)
SELECT variable, count(x)::BIGINT AS n,
       round_even((CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END) * 1000, 0) / 1000 AS skew,
       round_even((CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(x) END) * 1000, 0) / 1000 AS kurtosis
FROM l GROUP BY variable
