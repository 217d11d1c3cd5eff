WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
s AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(*) > 50),
w AS (SELECT * FROM s ORDER BY avg_rating DESC, movie_id ASC LIMIT 10)
SELECT w.movie_id, c.title, w.avg_rating
FROM w JOIN cat c ON c.movie_id = w.movie_id
ORDER BY w.avg_rating DESC, w.movie_id, c.title
