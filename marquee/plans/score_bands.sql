SELECT movie_id, avg(rating) AS avg_rating, (trunc(avg(rating)) - 1)::INTEGER AS band
FROM ratings GROUP BY movie_id HAVING count(*) > 50
