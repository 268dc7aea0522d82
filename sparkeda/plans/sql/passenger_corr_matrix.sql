WITH m AS (SELECT pclass, quantile_cont(age, 0.5) AS med FROM passengers GROUP BY pclass),
e AS (SELECT embarked AS mode FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked COLLATE "C" LIMIT 1),
f AS (SELECT quantile_cont(fare, 0.5) AS med FROM passengers),
i AS (SELECT passenger_id, survived, p.pclass, sex, coalesce(age, m.med) AS age, sibsp, parch,
             coalesce(fare, (SELECT med FROM f)) AS fare, coalesce(embarked, (SELECT mode FROM e)) AS embarked,
             adult_male, alone, sibsp + parch + 1 AS family_size, (CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END)::BIGINT AS is_alone
      FROM passengers p LEFT JOIN m ON p.pclass = m.pclass),
u AS (SELECT quantile_cont(fare, 0.75) + 1.5 * (quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25)) AS upper FROM i),
c AS (SELECT i.*, CASE WHEN age > 0 AND age <= 12 THEN 'Niño' WHEN age > 12 AND age <= 18 THEN 'Adolescente'
            WHEN age > 18 AND age <= 35 THEN 'Adulto joven' WHEN age > 35 AND age <= 60 THEN 'Adulto'
            WHEN age > 60 AND age <= 100 THEN 'Mayor' END AS age_group, CASE WHEN fare > upper THEN upper ELSE fare END AS fare_capped FROM i, u)
SELECT 'survived' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, survived) >= 2 AND regr_sxx(survived, survived) > 0 AND regr_syy(survived, survived) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, pclass) >= 2 AND regr_sxx(survived, pclass) > 0 AND regr_syy(survived, pclass) > 0 THEN regr_sxy(survived, pclass) / sqrt(regr_sxx(survived, pclass) * regr_syy(survived, pclass)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, age) >= 2 AND regr_sxx(survived, age) > 0 AND regr_syy(survived, age) > 0 THEN regr_sxy(survived, age) / sqrt(regr_sxx(survived, age) * regr_syy(survived, age)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, sibsp) >= 2 AND regr_sxx(survived, sibsp) > 0 AND regr_syy(survived, sibsp) > 0 THEN regr_sxy(survived, sibsp) / sqrt(regr_sxx(survived, sibsp) * regr_syy(survived, sibsp)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, parch) >= 2 AND regr_sxx(survived, parch) > 0 AND regr_syy(survived, parch) > 0 THEN regr_sxy(survived, parch) / sqrt(regr_sxx(survived, parch) * regr_syy(survived, parch)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, fare) >= 2 AND regr_sxx(survived, fare) > 0 AND regr_syy(survived, fare) > 0 THEN regr_sxy(survived, fare) / sqrt(regr_sxx(survived, fare) * regr_syy(survived, fare)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, family_size) >= 2 AND regr_sxx(survived, family_size) > 0 AND regr_syy(survived, family_size) > 0 THEN regr_sxy(survived, family_size) / sqrt(regr_sxx(survived, family_size) * regr_syy(survived, family_size)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'survived' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE survived IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(survived, is_alone) >= 2 AND regr_sxx(survived, is_alone) > 0 AND regr_syy(survived, is_alone) > 0 THEN regr_sxy(survived, is_alone) / sqrt(regr_sxx(survived, is_alone) * regr_syy(survived, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, survived) >= 2 AND regr_sxx(pclass, survived) > 0 AND regr_syy(pclass, survived) > 0 THEN regr_sxy(pclass, survived) / sqrt(regr_sxx(pclass, survived) * regr_syy(pclass, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, pclass) >= 2 AND regr_sxx(pclass, pclass) > 0 AND regr_syy(pclass, pclass) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, age) >= 2 AND regr_sxx(pclass, age) > 0 AND regr_syy(pclass, age) > 0 THEN regr_sxy(pclass, age) / sqrt(regr_sxx(pclass, age) * regr_syy(pclass, age)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, sibsp) >= 2 AND regr_sxx(pclass, sibsp) > 0 AND regr_syy(pclass, sibsp) > 0 THEN regr_sxy(pclass, sibsp) / sqrt(regr_sxx(pclass, sibsp) * regr_syy(pclass, sibsp)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, parch) >= 2 AND regr_sxx(pclass, parch) > 0 AND regr_syy(pclass, parch) > 0 THEN regr_sxy(pclass, parch) / sqrt(regr_sxx(pclass, parch) * regr_syy(pclass, parch)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, fare) >= 2 AND regr_sxx(pclass, fare) > 0 AND regr_syy(pclass, fare) > 0 THEN regr_sxy(pclass, fare) / sqrt(regr_sxx(pclass, fare) * regr_syy(pclass, fare)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, family_size) >= 2 AND regr_sxx(pclass, family_size) > 0 AND regr_syy(pclass, family_size) > 0 THEN regr_sxy(pclass, family_size) / sqrt(regr_sxx(pclass, family_size) * regr_syy(pclass, family_size)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'pclass' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE pclass IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(pclass, is_alone) >= 2 AND regr_sxx(pclass, is_alone) > 0 AND regr_syy(pclass, is_alone) > 0 THEN regr_sxy(pclass, is_alone) / sqrt(regr_sxx(pclass, is_alone) * regr_syy(pclass, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, survived) >= 2 AND regr_sxx(age, survived) > 0 AND regr_syy(age, survived) > 0 THEN regr_sxy(age, survived) / sqrt(regr_sxx(age, survived) * regr_syy(age, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, pclass) >= 2 AND regr_sxx(age, pclass) > 0 AND regr_syy(age, pclass) > 0 THEN regr_sxy(age, pclass) / sqrt(regr_sxx(age, pclass) * regr_syy(age, pclass)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, age) >= 2 AND regr_sxx(age, age) > 0 AND regr_syy(age, age) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, sibsp) >= 2 AND regr_sxx(age, sibsp) > 0 AND regr_syy(age, sibsp) > 0 THEN regr_sxy(age, sibsp) / sqrt(regr_sxx(age, sibsp) * regr_syy(age, sibsp)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, parch) >= 2 AND regr_sxx(age, parch) > 0 AND regr_syy(age, parch) > 0 THEN regr_sxy(age, parch) / sqrt(regr_sxx(age, parch) * regr_syy(age, parch)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, fare) >= 2 AND regr_sxx(age, fare) > 0 AND regr_syy(age, fare) > 0 THEN regr_sxy(age, fare) / sqrt(regr_sxx(age, fare) * regr_syy(age, fare)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, family_size) >= 2 AND regr_sxx(age, family_size) > 0 AND regr_syy(age, family_size) > 0 THEN regr_sxy(age, family_size) / sqrt(regr_sxx(age, family_size) * regr_syy(age, family_size)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'age' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE age IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(age, is_alone) >= 2 AND regr_sxx(age, is_alone) > 0 AND regr_syy(age, is_alone) > 0 THEN regr_sxy(age, is_alone) / sqrt(regr_sxx(age, is_alone) * regr_syy(age, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, survived) >= 2 AND regr_sxx(sibsp, survived) > 0 AND regr_syy(sibsp, survived) > 0 THEN regr_sxy(sibsp, survived) / sqrt(regr_sxx(sibsp, survived) * regr_syy(sibsp, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, pclass) >= 2 AND regr_sxx(sibsp, pclass) > 0 AND regr_syy(sibsp, pclass) > 0 THEN regr_sxy(sibsp, pclass) / sqrt(regr_sxx(sibsp, pclass) * regr_syy(sibsp, pclass)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, age) >= 2 AND regr_sxx(sibsp, age) > 0 AND regr_syy(sibsp, age) > 0 THEN regr_sxy(sibsp, age) / sqrt(regr_sxx(sibsp, age) * regr_syy(sibsp, age)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, sibsp) >= 2 AND regr_sxx(sibsp, sibsp) > 0 AND regr_syy(sibsp, sibsp) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, parch) >= 2 AND regr_sxx(sibsp, parch) > 0 AND regr_syy(sibsp, parch) > 0 THEN regr_sxy(sibsp, parch) / sqrt(regr_sxx(sibsp, parch) * regr_syy(sibsp, parch)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, fare) >= 2 AND regr_sxx(sibsp, fare) > 0 AND regr_syy(sibsp, fare) > 0 THEN regr_sxy(sibsp, fare) / sqrt(regr_sxx(sibsp, fare) * regr_syy(sibsp, fare)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, family_size) >= 2 AND regr_sxx(sibsp, family_size) > 0 AND regr_syy(sibsp, family_size) > 0 THEN regr_sxy(sibsp, family_size) / sqrt(regr_sxx(sibsp, family_size) * regr_syy(sibsp, family_size)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'sibsp' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE sibsp IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(sibsp, is_alone) >= 2 AND regr_sxx(sibsp, is_alone) > 0 AND regr_syy(sibsp, is_alone) > 0 THEN regr_sxy(sibsp, is_alone) / sqrt(regr_sxx(sibsp, is_alone) * regr_syy(sibsp, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, survived) >= 2 AND regr_sxx(parch, survived) > 0 AND regr_syy(parch, survived) > 0 THEN regr_sxy(parch, survived) / sqrt(regr_sxx(parch, survived) * regr_syy(parch, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, pclass) >= 2 AND regr_sxx(parch, pclass) > 0 AND regr_syy(parch, pclass) > 0 THEN regr_sxy(parch, pclass) / sqrt(regr_sxx(parch, pclass) * regr_syy(parch, pclass)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, age) >= 2 AND regr_sxx(parch, age) > 0 AND regr_syy(parch, age) > 0 THEN regr_sxy(parch, age) / sqrt(regr_sxx(parch, age) * regr_syy(parch, age)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, sibsp) >= 2 AND regr_sxx(parch, sibsp) > 0 AND regr_syy(parch, sibsp) > 0 THEN regr_sxy(parch, sibsp) / sqrt(regr_sxx(parch, sibsp) * regr_syy(parch, sibsp)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, parch) >= 2 AND regr_sxx(parch, parch) > 0 AND regr_syy(parch, parch) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, fare) >= 2 AND regr_sxx(parch, fare) > 0 AND regr_syy(parch, fare) > 0 THEN regr_sxy(parch, fare) / sqrt(regr_sxx(parch, fare) * regr_syy(parch, fare)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, family_size) >= 2 AND regr_sxx(parch, family_size) > 0 AND regr_syy(parch, family_size) > 0 THEN regr_sxy(parch, family_size) / sqrt(regr_sxx(parch, family_size) * regr_syy(parch, family_size)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'parch' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE parch IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(parch, is_alone) >= 2 AND regr_sxx(parch, is_alone) > 0 AND regr_syy(parch, is_alone) > 0 THEN regr_sxy(parch, is_alone) / sqrt(regr_sxx(parch, is_alone) * regr_syy(parch, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, survived) >= 2 AND regr_sxx(fare, survived) > 0 AND regr_syy(fare, survived) > 0 THEN regr_sxy(fare, survived) / sqrt(regr_sxx(fare, survived) * regr_syy(fare, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, pclass) >= 2 AND regr_sxx(fare, pclass) > 0 AND regr_syy(fare, pclass) > 0 THEN regr_sxy(fare, pclass) / sqrt(regr_sxx(fare, pclass) * regr_syy(fare, pclass)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, age) >= 2 AND regr_sxx(fare, age) > 0 AND regr_syy(fare, age) > 0 THEN regr_sxy(fare, age) / sqrt(regr_sxx(fare, age) * regr_syy(fare, age)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, sibsp) >= 2 AND regr_sxx(fare, sibsp) > 0 AND regr_syy(fare, sibsp) > 0 THEN regr_sxy(fare, sibsp) / sqrt(regr_sxx(fare, sibsp) * regr_syy(fare, sibsp)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, parch) >= 2 AND regr_sxx(fare, parch) > 0 AND regr_syy(fare, parch) > 0 THEN regr_sxy(fare, parch) / sqrt(regr_sxx(fare, parch) * regr_syy(fare, parch)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, fare) >= 2 AND regr_sxx(fare, fare) > 0 AND regr_syy(fare, fare) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, family_size) >= 2 AND regr_sxx(fare, family_size) > 0 AND regr_syy(fare, family_size) > 0 THEN regr_sxy(fare, family_size) / sqrt(regr_sxx(fare, family_size) * regr_syy(fare, family_size)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'fare' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE fare IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(fare, is_alone) >= 2 AND regr_sxx(fare, is_alone) > 0 AND regr_syy(fare, is_alone) > 0 THEN regr_sxy(fare, is_alone) / sqrt(regr_sxx(fare, is_alone) * regr_syy(fare, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, survived) >= 2 AND regr_sxx(family_size, survived) > 0 AND regr_syy(family_size, survived) > 0 THEN regr_sxy(family_size, survived) / sqrt(regr_sxx(family_size, survived) * regr_syy(family_size, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, pclass) >= 2 AND regr_sxx(family_size, pclass) > 0 AND regr_syy(family_size, pclass) > 0 THEN regr_sxy(family_size, pclass) / sqrt(regr_sxx(family_size, pclass) * regr_syy(family_size, pclass)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, age) >= 2 AND regr_sxx(family_size, age) > 0 AND regr_syy(family_size, age) > 0 THEN regr_sxy(family_size, age) / sqrt(regr_sxx(family_size, age) * regr_syy(family_size, age)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, sibsp) >= 2 AND regr_sxx(family_size, sibsp) > 0 AND regr_syy(family_size, sibsp) > 0 THEN regr_sxy(family_size, sibsp) / sqrt(regr_sxx(family_size, sibsp) * regr_syy(family_size, sibsp)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, parch) >= 2 AND regr_sxx(family_size, parch) > 0 AND regr_syy(family_size, parch) > 0 THEN regr_sxy(family_size, parch) / sqrt(regr_sxx(family_size, parch) * regr_syy(family_size, parch)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, fare) >= 2 AND regr_sxx(family_size, fare) > 0 AND regr_syy(family_size, fare) > 0 THEN regr_sxy(family_size, fare) / sqrt(regr_sxx(family_size, fare) * regr_syy(family_size, fare)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, family_size) >= 2 AND regr_sxx(family_size, family_size) > 0 AND regr_syy(family_size, family_size) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'family_size' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE family_size IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(family_size, is_alone) >= 2 AND regr_sxx(family_size, is_alone) > 0 AND regr_syy(family_size, is_alone) > 0 THEN regr_sxy(family_size, is_alone) / sqrt(regr_sxx(family_size, is_alone) * regr_syy(family_size, is_alone)) END AS r, false AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'survived' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND survived IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, survived) >= 2 AND regr_sxx(is_alone, survived) > 0 AND regr_syy(is_alone, survived) > 0 THEN regr_sxy(is_alone, survived) / sqrt(regr_sxx(is_alone, survived) * regr_syy(is_alone, survived)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'pclass' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND pclass IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, pclass) >= 2 AND regr_sxx(is_alone, pclass) > 0 AND regr_syy(is_alone, pclass) > 0 THEN regr_sxy(is_alone, pclass) / sqrt(regr_sxx(is_alone, pclass) * regr_syy(is_alone, pclass)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'age' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND age IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, age) >= 2 AND regr_sxx(is_alone, age) > 0 AND regr_syy(is_alone, age) > 0 THEN regr_sxy(is_alone, age) / sqrt(regr_sxx(is_alone, age) * regr_syy(is_alone, age)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'sibsp' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND sibsp IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, sibsp) >= 2 AND regr_sxx(is_alone, sibsp) > 0 AND regr_syy(is_alone, sibsp) > 0 THEN regr_sxy(is_alone, sibsp) / sqrt(regr_sxx(is_alone, sibsp) * regr_syy(is_alone, sibsp)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'parch' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND parch IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, parch) >= 2 AND regr_sxx(is_alone, parch) > 0 AND regr_syy(is_alone, parch) > 0 THEN regr_sxy(is_alone, parch) / sqrt(regr_sxx(is_alone, parch) * regr_syy(is_alone, parch)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'fare' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND fare IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, fare) >= 2 AND regr_sxx(is_alone, fare) > 0 AND regr_syy(is_alone, fare) > 0 THEN regr_sxy(is_alone, fare) / sqrt(regr_sxx(is_alone, fare) * regr_syy(is_alone, fare)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'family_size' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND family_size IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, family_size) >= 2 AND regr_sxx(is_alone, family_size) > 0 AND regr_syy(is_alone, family_size) > 0 THEN regr_sxy(is_alone, family_size) / sqrt(regr_sxx(is_alone, family_size) * regr_syy(is_alone, family_size)) END AS r, true AS lower_triangle FROM c
UNION ALL SELECT 'is_alone' AS row_var, 'is_alone' AS col_var, (count(*) FILTER (WHERE is_alone IS NOT NULL AND is_alone IS NOT NULL))::BIGINT AS n_pairs, CASE WHEN regr_count(is_alone, is_alone) >= 2 AND regr_sxx(is_alone, is_alone) > 0 AND regr_syy(is_alone, is_alone) > 0 THEN 1.0 END AS r, false AS lower_triangle FROM c
