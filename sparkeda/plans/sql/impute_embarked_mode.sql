WITH m AS (SELECT embarked AS mode FROM passengers WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked COLLATE "C" LIMIT 1)
SELECT passenger_id, embarked, coalesce(embarked, (SELECT mode FROM m)) AS embarked_filled FROM passengers
