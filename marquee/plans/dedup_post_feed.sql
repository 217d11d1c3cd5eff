SELECT DISTINCT seq, arrived_at, payload FROM post_feed
