WITH counts AS (
    SELECT
        window_seconds,
        time_bucket(INTERVAL 2 SECOND, arrived_at) + slide AS window_end,
        hashtag,
        count(*) AS n
    FROM tag_uses
    JOIN track_matches USING (post_id, arrived_at),
        slides,
        (VALUES (60), (10)) AS lengths (window_seconds)
    WHERE track_name = 'trending' AND ahead <= window_seconds
    GROUP BY ALL
)
SELECT
    window_seconds,
    window_end,
    row_number() OVER (one_window ORDER BY n DESC, hashtag)::INTEGER AS place,
    hashtag,
    n,
    count(*) OVER one_window AS total_tags
FROM counts
WINDOW one_window AS (PARTITION BY window_seconds, window_end)
QUALIFY place <= 10
