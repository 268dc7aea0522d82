SELECT 'type' AS "column", count(type)::BIGINT AS non_null, (count(*) FILTER (WHERE regexp_full_match(trim(type), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))::BIGINT AS numeric, CASE WHEN count(type) = 0 THEN NULL ELSE (count(*) FILTER (WHERE regexp_full_match(trim(type), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))::DOUBLE / count(type) END AS share FROM transfers
UNION ALL SELECT 'nameOrig' AS "column", count(nameOrig)::BIGINT AS non_null, (count(*) FILTER (WHERE regexp_full_match(trim(nameOrig), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))::BIGINT AS numeric, CASE WHEN count(nameOrig) = 0 THEN NULL ELSE (count(*) FILTER (WHERE regexp_full_match(trim(nameOrig), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))::DOUBLE / count(nameOrig) END AS share FROM transfers
UNION ALL SELECT 'nameDest' AS "column", count(nameDest)::BIGINT AS non_null, (count(*) FILTER (WHERE regexp_full_match(trim(nameDest), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))::BIGINT AS numeric, CASE WHEN count(nameDest) = 0 THEN NULL ELSE (count(*) FILTER (WHERE regexp_full_match(trim(nameDest), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))::DOUBLE / count(nameDest) END AS share FROM transfers
