SELECT
    time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS batch_end,
    post_id,
    score,
    printf(
        '[ %s%2d%s ] %s...',
        chr(27) || if(score > 0, '[32m', '[31m'), score, chr(27) || '[0m',
        split_part(text, chr(10), 1)[1:80]
    ) AS line
FROM deliveries
JOIN track_matches USING (post_id, arrived_at)
WHERE track_name = 'scores' AND score <> 0
