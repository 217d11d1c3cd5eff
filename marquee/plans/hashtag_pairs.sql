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
d AS (SELECT row_number() OVER () AS rid, list_distinct(tags) AS tags FROM p),
t AS (SELECT rid, unnest(tags) AS tag FROM d)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
