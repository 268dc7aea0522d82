SELECT passenger_id, fare, coalesce(fare, (SELECT quantile_cont(fare, 0.5) FROM passengers)) AS fare_filled FROM passengers
