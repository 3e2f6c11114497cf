WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, hashtag, count(*) AS n
    FROM tag_uses
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, hashtag) AS place,
        n / sum(n) OVER (PARTITION BY hour_start) AS share
    FROM counts
)
SELECT ranked.*, before.place AS previous_place
FROM ranked
LEFT JOIN ranked AS before
    ON before.hashtag = ranked.hashtag AND before.hour_start = ranked.hour_start - INTERVAL 1 HOUR
