WITH items AS (
    SELECT seq, arrived_at, u.pos::INTEGER AS pos, u.item
    FROM control_lines,
         LATERAL (SELECT unnest(string_split(line, ',')) AS item,
                         unnest(range(len(string_split(line, ',')))) AS pos) u
),
stripped AS (
    SELECT *, regexp_replace(item, '=+$', '') AS s FROM items
),
cmds AS (
    SELECT seq, arrived_at, pos,
           split_part(s, '=', 1) AS lang,
           coalesce(lower(split_part(s, '=', 2)) = 'true', false) AS enabled
    FROM stripped
    WHERE strpos(s, '=') > 0
),
raw AS (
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
ev AS (
    SELECT lang, arrived_at, 0 AS kind, seq, pos, enabled, NULL::VARCHAR[] AS tags FROM cmds
    UNION ALL
    SELECT lang, arrived_at, 1 AS kind, seq, 0 AS pos, NULL::BOOLEAN AS enabled, tags FROM p
),
st AS (
    SELECT *, last_value(enabled IGNORE NULLS) OVER (
        PARTITION BY lang ORDER BY arrived_at, kind, seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
    FROM ev
),
gated AS (SELECT seq, arrived_at, lang, tags, coalesce(state, false) AS passed FROM st WHERE kind = 1)
SELECT lang, unnest(tags) AS tag FROM gated WHERE passed
