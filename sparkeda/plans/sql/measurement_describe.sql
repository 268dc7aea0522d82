WITH m AS (SELECT sample_id, CAST(measurements[1] AS DOUBLE) AS sepal_length, CAST(measurements[2] AS DOUBLE) AS sepal_width, CAST(measurements[3] AS DOUBLE) AS petal_length, CAST(measurements[4] AS DOUBLE) AS petal_width,
             coalesce(s.name, CAST(target AS VARCHAR)) AS species
      FROM flower_samples f LEFT JOIN species_codes s ON f.target = s.code), l AS (SELECT species, 'sepal_length' AS variable, sepal_length AS x FROM m UNION ALL SELECT species, 'sepal_width' AS variable, sepal_width AS x FROM m UNION ALL SELECT species, 'petal_length' AS variable, petal_length AS x FROM m UNION ALL SELECT species, 'petal_width' AS variable, petal_width AS x FROM m)
SELECT variable, count(x)::BIGINT AS count, round_even((avg(x)) * 100, 0) / 100 AS mean, round_even((stddev_samp(x)) * 100, 0) / 100 AS std, round_even((min(x)) * 100, 0) / 100 AS min,
       round_even((quantile_cont(x, 0.25)) * 100, 0) / 100 AS q25, round_even((quantile_cont(x, 0.5)) * 100, 0) / 100 AS q50, round_even((quantile_cont(x, 0.75)) * 100, 0) / 100 AS q75, round_even((max(x)) * 100, 0) / 100 AS max
FROM l GROUP BY variable
