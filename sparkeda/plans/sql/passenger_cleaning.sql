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
SELECT * FROM c
