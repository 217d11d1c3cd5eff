SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY movie_id
