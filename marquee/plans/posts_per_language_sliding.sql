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
s AS (SELECT lang, floor(epoch_ms(arrived_at) / 60000)::BIGINT AS m FROM p),
e AS (SELECT lang, m + k AS end_minute FROM s, range(1, 6) r(k))
SELECT to_timestamp(end_minute * 60) AS window_end, lang, count(*) AS n FROM e GROUP BY 1, 2
