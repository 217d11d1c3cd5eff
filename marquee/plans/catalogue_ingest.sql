WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
)
SELECT movie_id, title, genres FROM cat
