SELECT type, count(*)::BIGINT AS rows, sum(isFraud)::BIGINT AS frauds, 100.0 * sum(isFraud) / count(*) AS fraud_rate
FROM transfers WHERE type IS NOT NULL GROUP BY type
