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
c AS (
    SELECT seq, arrived_at, lang, TRY_CAST(j->>'$.timestamp_ms' AS BIGINT) AS cms FROM p
    WHERE coalesce(json_type(j->'$.delete') = 'OBJECT', false) = false
),
k AS (SELECT * FROM c WHERE cms IS NOT NULL),
s AS (SELECT seq, max(cms) AS m FROM k GROUP BY seq),
r AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM s)
SELECT k.seq, k.arrived_at, k.lang, make_timestamptz(k.cms * 1000) AS created_at
FROM k JOIN r ON k.seq = r.seq WHERE k.cms < r.mb - 600000
