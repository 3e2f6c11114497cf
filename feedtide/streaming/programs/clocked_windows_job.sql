WITH series (track_name, window_seconds, step) AS (
    VALUES ('monitor', 10, 10), ('monitor', 30, 30), ('trending', 10, 2), ('trending', 60, 2),
        ('capture', 5, 20)
),
bounds AS (
    SELECT floor(epoch(min(arrived_at)))::BIGINT AS lo, floor(epoch(max(arrived_at)))::BIGINT AS hi
    FROM posts
),
windows AS (
    SELECT
        track_name,
        window_seconds,
        to_timestamp(unnest(generate_series(lo - lo % step + step, hi + window_seconds, step)))
            AS window_end
    FROM series, bounds
),
counted AS (
    SELECT track_name AS track, arrived_at, if(track_name = 'monitor', 1, len(hashtags)) AS n
    FROM cut_rows
    JOIN track_matches USING (post_id, arrived_at)
    WHERE track_name = 'trending' OR lang = 'en'
),
sizes AS (
    SELECT track_name, window_seconds, window_end, coalesce(sum(n), 0)::BIGINT AS n
    FROM windows
    LEFT JOIN counted ON track = track_name
        AND arrived_at >= window_end - to_seconds(window_seconds) AND arrived_at < window_end
    GROUP BY ALL
)
SELECT sizes.*, (epoch_us(window_end) - epoch_us(arrived_at)) // 1000 AS silent_ms
FROM sizes
ASOF JOIN posts ON window_end > arrived_at
