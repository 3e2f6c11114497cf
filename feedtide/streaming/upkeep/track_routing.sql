SELECT track_name, post_id, arrived_at, terms
FROM posts
JOIN track_matches USING (post_id, arrived_at)
