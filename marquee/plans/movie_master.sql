WITH versions AS (
    SELECT movie_id, title, genres, row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, title, genres) AS rk
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
    GROUP BY movie_id, title, genres
)
SELECT movie_id, title, TRY_CAST(regexp_extract(rtrim(title, ' '), '\(([0-9]{4})\)$', 1) AS INTEGER) AS release_year,
       list_sort(list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))) AS genres
FROM versions WHERE rk = 1
