SELECT movie_id, count(*) AS n_rows,
       count(DISTINCT (coalesce(title, chr(0) || 'null'), coalesce(genres, chr(0) || 'null'))) AS n_versions
FROM movies WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 2
