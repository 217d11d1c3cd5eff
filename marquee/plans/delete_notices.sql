WITH raw AS (
    SELECT seq, arrived_at, payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM post_feed
),
p AS (
    SELECT seq, arrived_at, j,
           coalesce(j->>'$.lang', '') AS lang,
           coalesce(j->>'$.text', '') AS text,
           coalesce(list_filter(json_extract_string(j, '$.entities.hashtags[*].text'), lambda x: x IS NOT NULL),
                    []::VARCHAR[]) AS tags
    FROM raw
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT seq, arrived_at, TRY_CAST(j->>'$.delete.status.id' AS BIGINT) AS deleted_id,
       TRY_CAST(j->>'$.delete.status.user_id' AS BIGINT) AS user_id
FROM p WHERE json_type(j->'$.delete') = 'OBJECT'
