SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(*) > 50
