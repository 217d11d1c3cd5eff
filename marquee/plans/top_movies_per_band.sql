WITH s AS (
    SELECT movie_id, avg(rating) AS avg_rating, (trunc(avg(rating)) - 1)::INTEGER AS band
    FROM ratings GROUP BY movie_id HAVING count(*) > 50
), r AS (
    SELECT *, row_number() OVER (PARTITION BY band ORDER BY avg_rating DESC, movie_id) AS rank FROM s
)
SELECT band, rank::INTEGER AS rank, movie_id, avg_rating FROM r WHERE rank <= 10
