WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
m AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id)
SELECT c.movie_id, c.title, list_sort(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genres, coalesce(m.n, 0) AS n, m.avg_rating
FROM cat c LEFT JOIN m ON c.movie_id = m.movie_id
