WITH m AS (SELECT pclass, quantile_cont(age, 0.5) AS class_median FROM passengers GROUP BY pclass)
SELECT passenger_id, pclass, age, class_median, coalesce(age, class_median) AS age_filled FROM passengers LEFT JOIN m USING (pclass)
