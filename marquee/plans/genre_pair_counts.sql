WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
),
t AS (SELECT row_number() OVER () AS rid, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS g FROM cat)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS n
FROM t a JOIN t b ON a.rid = b.rid AND a.g < b.g
GROUP BY a.g, b.g
