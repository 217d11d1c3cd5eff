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
d AS (SELECT DISTINCT * FROM cmds),
o AS (
    SELECT *, lag(enabled) OVER (PARTITION BY lang ORDER BY arrived_at, seq, pos) AS prev,
           row_number() OVER (PARTITION BY lang ORDER BY arrived_at, seq, pos) AS rn
    FROM d
)
SELECT s.lang, s.arrived_at AS open_from,
       (SELECT min(x.arrived_at) FROM o x WHERE x.lang = s.lang AND x.rn > s.rn AND NOT x.enabled) AS open_to
FROM o s WHERE s.enabled AND coalesce(s.prev, false) = false
