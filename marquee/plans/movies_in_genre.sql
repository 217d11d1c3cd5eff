WITH cat AS (
    SELECT movie_id, title, genres
    FROM movies
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
)
SELECT title, list_sort(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genres FROM cat WHERE list_contains(string_split(genres, '|'), 'Drama')
