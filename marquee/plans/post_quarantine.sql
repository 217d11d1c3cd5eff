SELECT seq, arrived_at, payload FROM post_feed
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false)
