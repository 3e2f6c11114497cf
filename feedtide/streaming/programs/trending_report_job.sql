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
),
ends AS (
    SELECT unnest(generate_series(min(pane_end), max(pane_end), INTERVAL 2 SECOND)) AS window_end
    FROM (
        SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) + INTERVAL 2 SECOND AS pane_end FROM posts
    )
),
windows AS (
    SELECT unnest([60, 10]) AS window_seconds, window_end FROM ends
)
SELECT
    window_seconds,
    window_end,
    0 AS line_no,
    format('Popular topics in last {} seconds ({} total):', window_seconds, count(hashtag)) AS line
FROM windows
LEFT JOIN counts USING (window_seconds, window_end)
GROUP BY window_seconds, window_end
UNION ALL
SELECT
    window_seconds,
    window_end,
    row_number() OVER (
        PARTITION BY window_seconds, window_end ORDER BY n DESC, hashtag
    )::INTEGER AS line_no,
    format('{} ({} tweets)', hashtag, n)
FROM windows
JOIN counts USING (window_seconds, window_end)
QUALIFY line_no <= 10
