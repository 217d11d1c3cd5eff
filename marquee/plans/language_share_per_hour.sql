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
c AS (SELECT to_timestamp((floor(epoch_ms(arrived_at) / 3600000) + 1) * 3600) AS window_end, lang, count(*) AS n FROM p GROUP BY 1, 2)
SELECT window_end, lang, n, n / sum(n) OVER (PARTITION BY window_end) AS share FROM c
