WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
)
SELECT genre, count(*) AS n FROM (SELECT unnest(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genre FROM cat) GROUP BY genre
