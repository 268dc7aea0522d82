SELECT pclass, count(age)::BIGINT AS ages, quantile_cont(age, 0.5) AS median_age FROM passengers WHERE pclass IS NOT NULL GROUP BY pclass
