SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
