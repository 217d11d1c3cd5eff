WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
)
SELECT user_id, movie_id, rating, rated_at FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.movie_id = r.movie_id)
