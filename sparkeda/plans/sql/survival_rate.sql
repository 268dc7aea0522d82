SELECT count(*)::BIGINT AS rows, sum(survived)::BIGINT AS survivors, 100.0 * sum(survived) / count(*) AS rate FROM passengers
