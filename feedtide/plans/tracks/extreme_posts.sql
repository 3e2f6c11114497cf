SELECT
    track_name,
    time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
    sign(score)::INTEGER AS polarity,
    row_number() OVER (
        PARTITION BY track_name, hour_start, polarity ORDER BY abs(score) DESC, post_id
    )::INTEGER AS place,
    post_id, score, text
FROM first_posts
JOIN track_matches USING (post_id, arrived_at)
WHERE score <> 0
QUALIFY place <= 10
