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
)
SELECT seq, arrived_at, pos, item FROM stripped WHERE strpos(s, '=') = 0
