WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
tok AS (SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre FROM cat)
SELECT t.genre, count(*) AS n, avg(r.rating) AS avg_rating
FROM tok t JOIN ratings r ON t.movie_id = r.movie_id GROUP BY t.genre
