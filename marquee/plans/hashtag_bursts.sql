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
occ AS (
    SELECT p.seq, p.arrived_at, p.lang, u.tag, u.pos
    FROM p, LATERAL (SELECT unnest(p.tags) AS tag, unnest(range(len(p.tags))) AS pos) u
),
o AS (SELECT tag, arrived_at, lag(arrived_at) OVER (PARTITION BY tag ORDER BY arrived_at) AS prev FROM occ),
s AS (
    SELECT tag, arrived_at,
           sum(CASE WHEN prev IS NULL OR arrived_at - prev >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY tag ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS bid
    FROM o
)
SELECT tag, min(arrived_at) AS burst_start, max(arrived_at) + INTERVAL 10 MINUTE AS burst_end, count(*) AS n
FROM s GROUP BY tag, bid
