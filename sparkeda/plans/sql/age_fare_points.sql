WITH m AS (SELECT pclass, quantile_cont(age, 0.5) AS age FROM passengers GROUP BY pclass),
i AS (SELECT survived, coalesce(p.age, m.age) AS age, coalesce(fare, (SELECT quantile_cont(fare, 0.5) FROM passengers)) AS fare
      FROM passengers p LEFT JOIN m ON p.pclass = m.pclass)
SELECT survived, age, fare, count(*) AS passengers FROM i WHERE age IS NOT NULL AND fare IS NOT NULL GROUP BY ALL
