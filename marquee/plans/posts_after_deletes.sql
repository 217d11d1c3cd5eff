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
),
kept AS (
    SELECT DISTINCT seq, TRY_CAST(j->>'$.id' AS BIGINT) AS post_id, lang, text FROM p
    WHERE TRY_CAST(j->>'$.id' AS BIGINT) IS NOT NULL AND coalesce(json_type(j->'$.delete') = 'OBJECT', false) = false
),
gone AS (
    SELECT TRY_CAST(j->>'$.delete.status.id' AS BIGINT) AS post_id FROM p
    WHERE json_type(j->'$.delete') = 'OBJECT'
)
SELECT seq, post_id, lang, text FROM kept
WHERE post_id NOT IN (SELECT post_id FROM gone WHERE post_id IS NOT NULL)
