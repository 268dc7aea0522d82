SELECT sibsp + parch + 1 AS family_size, count(*) AS rows, 100 * avg(survived) AS rate FROM passengers GROUP BY 1
