SELECT sex, pclass, count(*)::BIGINT AS rows, 100.0 * avg(survived) AS rate FROM passengers WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex, pclass
