SELECT isFraud, count(*)::BIGINT AS count, round_even(100.0 * count(*) / (SELECT count(*) FROM transfers) * 10000, 0) / 10000 AS pct
FROM transfers WHERE isFraud IS NOT NULL GROUP BY isFraud
