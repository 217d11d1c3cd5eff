WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
pairs AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, split_part(genres, '|', 1) AS genre
    FROM cat c JOIN ratings r ON c.movie_id = r.movie_id
)
SELECT genre, year(to_timestamp(rated_at) AT TIME ZONE 'UTC')::INTEGER AS year, count(*) AS n, avg(rating) AS avg_rating
FROM pairs WHERE rated_at IS NOT NULL GROUP BY 1, 2
