WITH handled AS (
    SELECT
        track_name AS program,
        arrived_at,
        CASE
            WHEN track_name IN ('monitor', 'capture') THEN (lang = 'en')::INTEGER
            WHEN track_name = 'trending' THEN len(hashtags)
            WHEN track_name = 'scores' THEN (score <> 0)::INTEGER
        END AS records
    FROM deliveries
    JOIN track_matches USING (post_id, arrived_at)
    UNION ALL
    SELECT 'console', arrived_at, 1 FROM deliveries WHERE score <> 0
)
SELECT
    program, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start, sum(records)::BIGINT AS n
FROM handled
WHERE records > 0
GROUP BY ALL
