WITH raw AS (
    SELECT DISTINCT seq, arrived_at, TRY_CAST((CASE WHEN json_valid(payload) THEN payload::JSON END)->>'$.user.id' AS BIGINT) AS user_id
    FROM post_feed
),
p AS (SELECT * FROM raw WHERE user_id IS NOT NULL),
spans AS (
    SELECT a.user_id, a.seq, a.arrived_at, count(*) AS n
    FROM p a JOIN p b ON a.user_id = b.user_id
        AND b.arrived_at >= a.arrived_at AND b.arrived_at < a.arrived_at + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT user_id, max(n) AS peak_n, arg_min(arrived_at, (-n, arrived_at)) AS peak_start, count(*) AS n
FROM spans GROUP BY user_id HAVING max(n) >= 5
