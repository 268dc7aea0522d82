WITH q AS (SELECT quantile_cont(fare, 0.75) + 1.5 * (quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25)) AS upper FROM passengers)
SELECT passenger_id, fare, CASE WHEN fare > upper THEN upper ELSE fare END AS fare_capped FROM passengers, q
