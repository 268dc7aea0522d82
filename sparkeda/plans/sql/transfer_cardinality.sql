SELECT 'type' AS "column", count(DISTINCT type)::BIGINT AS distinct, round_even(100.0 * count(DISTINCT type) / count(*) * 100, 0) / 100 AS pct, count(DISTINCT type) > 100 AS possible_id FROM transfers
UNION ALL SELECT 'nameOrig' AS "column", count(DISTINCT nameOrig)::BIGINT AS distinct, round_even(100.0 * count(DISTINCT nameOrig) / count(*) * 100, 0) / 100 AS pct, count(DISTINCT nameOrig) > 100 AS possible_id FROM transfers
UNION ALL SELECT 'nameDest' AS "column", count(DISTINCT nameDest)::BIGINT AS distinct, round_even(100.0 * count(DISTINCT nameDest) / count(*) * 100, 0) / 100 AS pct, count(DISTINCT nameDest) > 100 AS possible_id FROM transfers
