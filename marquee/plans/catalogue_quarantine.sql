SELECT movie_id, title, genres FROM movies
WHERE movie_id IS NULL OR title IS NULL OR genres IS NULL
