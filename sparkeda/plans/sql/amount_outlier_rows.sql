WITH q AS (SELECT quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.75) AS q3
           FROM (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM transfers))
SELECT transfers.* FROM transfers, q
WHERE NOT isnan(amount) AND (amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1))
