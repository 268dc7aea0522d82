SELECT passenger_id, age, CASE WHEN age > 0 AND age <= 12 THEN 'Niño' WHEN age > 12 AND age <= 18 THEN 'Adolescente'
            WHEN age > 18 AND age <= 35 THEN 'Adulto joven' WHEN age > 35 AND age <= 60 THEN 'Adulto'
            WHEN age > 60 AND age <= 100 THEN 'Mayor' END AS age_group,
       (CASE WHEN age > 0 AND age <= 12 THEN 1 WHEN age > 12 AND age <= 18 THEN 2 WHEN age > 18 AND age <= 35 THEN 3
            WHEN age > 35 AND age <= 60 THEN 4 WHEN age > 60 AND age <= 100 THEN 5 END)::INTEGER AS age_order
FROM passengers
