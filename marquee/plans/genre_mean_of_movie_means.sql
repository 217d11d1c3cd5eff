WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
m AS (SELECT movie_id, avg(rating) AS mm FROM ratings GROUP BY movie_id)
SELECT split_part(genres, '|', 1) AS genre, count(*) AS n_movies, avg(m.mm) AS avg_rating
FROM cat c JOIN m ON c.movie_id = m.movie_id GROUP BY 1
