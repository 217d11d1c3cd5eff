WITH raw AS (
    SELECT arrived_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM post_feed
),
p AS (
    SELECT arrived_at, coalesce(json_type(j->'$.delete') = 'OBJECT', false) AS is_notice,
           TRY_CAST(j->>'$.id' AS BIGINT) AS id, TRY_CAST(j->>'$.delete.status.id' AS BIGINT) AS deleted_id
    FROM raw WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
gone AS (SELECT deleted_id AS post_id, min(arrived_at) AS deleted_at FROM p WHERE is_notice AND deleted_id IS NOT NULL GROUP BY 1),
found AS (
    SELECT g.post_id, g.deleted_at, min(p.arrived_at) AS posted_at
    FROM gone g LEFT JOIN p ON p.id = g.post_id AND NOT p.is_notice
        AND p.arrived_at BETWEEN g.deleted_at - INTERVAL 7 DAY AND g.deleted_at + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT post_id, deleted_at, posted_at, (epoch_us(deleted_at) - epoch_us(posted_at)) / 1e6 AS stood_seconds FROM found
