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
)
SELECT lower(tag) AS tag_lower, list_sort(list_distinct(list(tag))) AS variants, count(*) AS n
FROM occ GROUP BY 1 HAVING count(DISTINCT tag) >= 2
