SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS batch_end, post_id, text
FROM posts
JOIN track_matches USING (post_id, arrived_at)
WHERE track_name = 'capture' AND lang = 'en'
