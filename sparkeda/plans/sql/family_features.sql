SELECT passenger_id, sibsp, parch, sibsp + parch + 1 AS family_size, CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END::BIGINT AS is_alone FROM passengers
