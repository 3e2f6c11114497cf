SELECT
    window_seconds,
    time_bucket(to_seconds(window_seconds), arrived_at) + to_seconds(window_seconds) AS window_end,
    sentiment,
    count(*) AS n
FROM deliveries
JOIN track_matches USING (post_id, arrived_at), (VALUES (10), (30)) AS lengths (window_seconds)
WHERE track_name = 'monitor' AND lang = 'en'
GROUP BY ALL
