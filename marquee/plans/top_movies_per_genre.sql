WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
s AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(*) > 50),
mg AS (SELECT DISTINCT movie_id, split_part(genres, '|', 1) AS genre FROM cat),
r AS (
    SELECT mg.genre, s.movie_id, s.avg_rating,
           row_number() OVER (PARTITION BY mg.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rank
    FROM mg JOIN s ON mg.movie_id = s.movie_id
)
SELECT genre, rank::INTEGER AS rank, movie_id, avg_rating FROM r WHERE rank <= 10
