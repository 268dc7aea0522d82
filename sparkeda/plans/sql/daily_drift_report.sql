WITH v AS (
    UNPIVOT (SELECT (step - 1) // 24 + 1 AS day, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM transfers)
    ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest INTO NAME "column" VALUE x
),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT (step - 1) // 24 + 1 AS day FROM transfers)),
names AS (SELECT unnest(['amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest']) AS "column"),
sides AS (
    SELECT "column", d.day, x, (v.day = d.day)::INT AS one, (v.day = d.previous_day)::INT AS other
    FROM days d JOIN v ON v.day IN (d.day, d.previous_day) WHERE d.previous_day IS NOT NULL AND NOT isnan(x)
),
upto AS (
    SELECT "column", day, sum(one) OVER w AS a, sum(other) OVER w AS b, sum(one) OVER g AS n, sum(other) OVER g AS previous_n
    FROM sides WINDOW w AS (PARTITION BY "column", day ORDER BY x), g AS (PARTITION BY "column", day)
),
gaps AS (
    SELECT "column", day, max(n) AS n, max(previous_n) AS previous_n,
        CASE WHEN max(n) > 0 AND max(previous_n) > 0 THEN max(abs(a / nullif(n, 0) - b / nullif(previous_n, 0))) END AS distance
    FROM upto GROUP BY ALL
)
SELECT "column", day, previous_day, coalesce(n, 0)::BIGINT AS n, coalesce(previous_n, 0)::BIGINT AS previous_n, distance
FROM days CROSS JOIN names LEFT JOIN gaps USING ("column", day) WHERE previous_day IS NOT NULL
