WITH m AS (SELECT sample_id, CAST(measurements[1] AS DOUBLE) AS sepal_length, CAST(measurements[2] AS DOUBLE) AS sepal_width, CAST(measurements[3] AS DOUBLE) AS petal_length, CAST(measurements[4] AS DOUBLE) AS petal_width,
             coalesce(s.name, CAST(target AS VARCHAR)) AS species
      FROM flower_samples f LEFT JOIN species_codes s ON f.target = s.code)
SELECT 'sepal_length' AS row_var, 'sepal_length' AS col_var, (count(*) FILTER (WHERE sepal_length IS NOT NULL AND sepal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_length, sepal_length) >= 2 AND regr_sxx(sepal_length, sepal_length) > 0 AND regr_syy(sepal_length, sepal_length) > 0 THEN 1.0 END AS r FROM m
UNION ALL SELECT 'sepal_length' AS row_var, 'sepal_width' AS col_var, (count(*) FILTER (WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_length, sepal_width) >= 2 AND regr_sxx(sepal_length, sepal_width) > 0 AND regr_syy(sepal_length, sepal_width) > 0 THEN regr_sxy(sepal_length, sepal_width) / sqrt(regr_sxx(sepal_length, sepal_width) * regr_syy(sepal_length, sepal_width)) END AS r FROM m
UNION ALL SELECT 'sepal_length' AS row_var, 'petal_length' AS col_var, (count(*) FILTER (WHERE sepal_length IS NOT NULL AND petal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_length, petal_length) >= 2 AND regr_sxx(sepal_length, petal_length) > 0 AND regr_syy(sepal_length, petal_length) > 0 THEN regr_sxy(sepal_length, petal_length) / sqrt(regr_sxx(sepal_length, petal_length) * regr_syy(sepal_length, petal_length)) END AS r FROM m
UNION ALL SELECT 'sepal_length' AS row_var, 'petal_width' AS col_var, (count(*) FILTER (WHERE sepal_length IS NOT NULL AND petal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_length, petal_width) >= 2 AND regr_sxx(sepal_length, petal_width) > 0 AND regr_syy(sepal_length, petal_width) > 0 THEN regr_sxy(sepal_length, petal_width) / sqrt(regr_sxx(sepal_length, petal_width) * regr_syy(sepal_length, petal_width)) END AS r FROM m
UNION ALL SELECT 'sepal_width' AS row_var, 'sepal_length' AS col_var, (count(*) FILTER (WHERE sepal_width IS NOT NULL AND sepal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_width, sepal_length) >= 2 AND regr_sxx(sepal_width, sepal_length) > 0 AND regr_syy(sepal_width, sepal_length) > 0 THEN regr_sxy(sepal_width, sepal_length) / sqrt(regr_sxx(sepal_width, sepal_length) * regr_syy(sepal_width, sepal_length)) END AS r FROM m
UNION ALL SELECT 'sepal_width' AS row_var, 'sepal_width' AS col_var, (count(*) FILTER (WHERE sepal_width IS NOT NULL AND sepal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_width, sepal_width) >= 2 AND regr_sxx(sepal_width, sepal_width) > 0 AND regr_syy(sepal_width, sepal_width) > 0 THEN 1.0 END AS r FROM m
UNION ALL SELECT 'sepal_width' AS row_var, 'petal_length' AS col_var, (count(*) FILTER (WHERE sepal_width IS NOT NULL AND petal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_width, petal_length) >= 2 AND regr_sxx(sepal_width, petal_length) > 0 AND regr_syy(sepal_width, petal_length) > 0 THEN regr_sxy(sepal_width, petal_length) / sqrt(regr_sxx(sepal_width, petal_length) * regr_syy(sepal_width, petal_length)) END AS r FROM m
UNION ALL SELECT 'sepal_width' AS row_var, 'petal_width' AS col_var, (count(*) FILTER (WHERE sepal_width IS NOT NULL AND petal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sepal_width, petal_width) >= 2 AND regr_sxx(sepal_width, petal_width) > 0 AND regr_syy(sepal_width, petal_width) > 0 THEN regr_sxy(sepal_width, petal_width) / sqrt(regr_sxx(sepal_width, petal_width) * regr_syy(sepal_width, petal_width)) END AS r FROM m
UNION ALL SELECT 'petal_length' AS row_var, 'sepal_length' AS col_var, (count(*) FILTER (WHERE petal_length IS NOT NULL AND sepal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_length, sepal_length) >= 2 AND regr_sxx(petal_length, sepal_length) > 0 AND regr_syy(petal_length, sepal_length) > 0 THEN regr_sxy(petal_length, sepal_length) / sqrt(regr_sxx(petal_length, sepal_length) * regr_syy(petal_length, sepal_length)) END AS r FROM m
UNION ALL SELECT 'petal_length' AS row_var, 'sepal_width' AS col_var, (count(*) FILTER (WHERE petal_length IS NOT NULL AND sepal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_length, sepal_width) >= 2 AND regr_sxx(petal_length, sepal_width) > 0 AND regr_syy(petal_length, sepal_width) > 0 THEN regr_sxy(petal_length, sepal_width) / sqrt(regr_sxx(petal_length, sepal_width) * regr_syy(petal_length, sepal_width)) END AS r FROM m
UNION ALL SELECT 'petal_length' AS row_var, 'petal_length' AS col_var, (count(*) FILTER (WHERE petal_length IS NOT NULL AND petal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_length, petal_length) >= 2 AND regr_sxx(petal_length, petal_length) > 0 AND regr_syy(petal_length, petal_length) > 0 THEN 1.0 END AS r FROM m
UNION ALL SELECT 'petal_length' AS row_var, 'petal_width' AS col_var, (count(*) FILTER (WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_length, petal_width) >= 2 AND regr_sxx(petal_length, petal_width) > 0 AND regr_syy(petal_length, petal_width) > 0 THEN regr_sxy(petal_length, petal_width) / sqrt(regr_sxx(petal_length, petal_width) * regr_syy(petal_length, petal_width)) END AS r FROM m
UNION ALL SELECT 'petal_width' AS row_var, 'sepal_length' AS col_var, (count(*) FILTER (WHERE petal_width IS NOT NULL AND sepal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_width, sepal_length) >= 2 AND regr_sxx(petal_width, sepal_length) > 0 AND regr_syy(petal_width, sepal_length) > 0 THEN regr_sxy(petal_width, sepal_length) / sqrt(regr_sxx(petal_width, sepal_length) * regr_syy(petal_width, sepal_length)) END AS r FROM m
UNION ALL SELECT 'petal_width' AS row_var, 'sepal_width' AS col_var, (count(*) FILTER (WHERE petal_width IS NOT NULL AND sepal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_width, sepal_width) >= 2 AND regr_sxx(petal_width, sepal_width) > 0 AND regr_syy(petal_width, sepal_width) > 0 THEN regr_sxy(petal_width, sepal_width) / sqrt(regr_sxx(petal_width, sepal_width) * regr_syy(petal_width, sepal_width)) END AS r FROM m
UNION ALL SELECT 'petal_width' AS row_var, 'petal_length' AS col_var, (count(*) FILTER (WHERE petal_width IS NOT NULL AND petal_length IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_width, petal_length) >= 2 AND regr_sxx(petal_width, petal_length) > 0 AND regr_syy(petal_width, petal_length) > 0 THEN regr_sxy(petal_width, petal_length) / sqrt(regr_sxx(petal_width, petal_length) * regr_syy(petal_width, petal_length)) END AS r FROM m
UNION ALL SELECT 'petal_width' AS row_var, 'petal_width' AS col_var, (count(*) FILTER (WHERE petal_width IS NOT NULL AND petal_width IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(petal_width, petal_width) >= 2 AND regr_sxx(petal_width, petal_width) > 0 AND regr_syy(petal_width, petal_width) > 0 THEN 1.0 END AS r FROM m
