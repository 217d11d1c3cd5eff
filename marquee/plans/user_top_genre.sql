WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
pairs AS (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_at, split_part(genres, '|', 1) AS genre
    FROM cat c JOIN ratings r ON c.movie_id = r.movie_id
),
g AS (SELECT user_id, genre, count(*) AS n, avg(rating) AS avg_rating FROM pairs GROUP BY user_id, genre),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre ASC) AS rk FROM g)
SELECT user_id, genre, n, avg_rating FROM r WHERE rk = 1
