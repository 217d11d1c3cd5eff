WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rk
    FROM ratings
)
SELECT user_id, movie_id, rating, rated_at FROM ranked WHERE rk = 1
