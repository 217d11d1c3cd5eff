SELECT movie_id, year(to_timestamp(rated_at) AT TIME ZONE 'UTC')::INTEGER AS year, count(*) AS n, avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
