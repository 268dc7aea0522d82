WITH t AS (SELECT DISTINCT ON (txn_id) type, isFraud = 1 AS fraud, isFlaggedFraud = 1 AS flagged,
                  CASE WHEN NOT isnan(amount) THEN amount END AS a,
                  CASE WHEN NOT isnan(oldbalanceOrg) THEN oldbalanceOrg END AS b, CASE WHEN NOT isnan(newbalanceOrig) THEN newbalanceOrig END AS c,
                  CASE WHEN NOT isnan(oldbalanceDest) THEN oldbalanceDest END AS d, CASE WHEN NOT isnan(newbalanceDest) THEN newbalanceDest END AS e
           FROM transfers),
f AS (SELECT quantile_cont(a, 0.75) + 1.5 * (quantile_cont(a, 0.75) - quantile_cont(a, 0.25)) AS fence FROM t),
r AS (SELECT fraud, a, coalesce(a < 0, false) AS r1, coalesce(b < 0, false) OR coalesce(c < 0, false) OR coalesce(d < 0, false) OR coalesce(e < 0, false) AS r2,
             coalesce(type IN ('TRANSFER', 'CASH_OUT') AND b > 0 AND a > b, false) AS r3, coalesce(abs(b - c - a) > 1, false) AS r4,
             coalesce(a > fence, false) AS r5, coalesce(flagged, false) AS r6 FROM t, f),
l AS (SELECT fraud, a, unnest(['negative_amount', 'negative_balance', 'overdraft', 'balance_mismatch', 'high_amount', 'system_flag', 'any']) AS rule,
             unnest([r1, r2, r3, r4, r5, r6, r1 OR r2 OR r3 OR r4 OR r5 OR r6]) AS met FROM r)
SELECT rule, count(*) FILTER (WHERE met) AS alerts, count(*) FILTER (WHERE met AND fraud) AS caught, count(*) FILTER (WHERE met AND NOT fraud) AS false_alarms,
       100.0 * count(*) FILTER (WHERE met AND fraud) / nullif(count(*) FILTER (WHERE met), 0) AS "precision",
       100.0 * count(*) FILTER (WHERE met AND fraud) / nullif(count(*) FILTER (WHERE fraud), 0) AS recall,
       coalesce(sum(a) FILTER (WHERE met AND fraud), 0) AS amount_caught
FROM l GROUP BY rule
