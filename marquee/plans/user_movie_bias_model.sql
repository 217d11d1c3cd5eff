WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rk
    FROM ratings
),
cur AS (SELECT user_id, movie_id, rating FROM ranked WHERE rk = 1),
g AS (SELECT avg(rating) AS mu, count(*) AS n FROM cur),
mb AS (SELECT movie_id, count(*) AS n, avg(rating - (SELECT mu FROM g)) AS bias FROM cur GROUP BY movie_id),
ub AS (
    SELECT c.user_id, count(*) AS n, avg(c.rating - (SELECT mu FROM g) - mb.bias) AS bias
    FROM cur c JOIN mb ON c.movie_id = mb.movie_id GROUP BY c.user_id
)
SELECT 'global' AS entity, NULL::BIGINT AS id, n, mu AS bias FROM g
UNION ALL SELECT 'movie', movie_id, n, bias FROM mb
UNION ALL SELECT 'user', user_id, n, bias FROM ub
