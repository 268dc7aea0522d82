WITH m AS (SELECT sample_id, CAST(measurements[1] AS DOUBLE) AS sepal_length, CAST(measurements[2] AS DOUBLE) AS sepal_width, CAST(measurements[3] AS DOUBLE) AS petal_length, CAST(measurements[4] AS DOUBLE) AS petal_width,
             coalesce(s.name, CAST(target AS VARCHAR)) AS species
      FROM flower_samples f LEFT JOIN species_codes s ON f.target = s.code)
SELECT * FROM m
