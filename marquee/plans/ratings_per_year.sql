SELECT year(to_timestamp(rated_at) AT TIME ZONE 'UTC')::INTEGER AS year, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
