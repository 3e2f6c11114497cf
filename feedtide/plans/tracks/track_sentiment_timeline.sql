WITH english AS (
    SELECT
        post_id, arrived_at, sentiment,
        time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
        count(*) OVER (PARTITION BY minute_start) AS in_minute
    FROM first_posts
    WHERE lang = 'en'
),
minutes AS (
    SELECT
        track_name,
        minute_start,
        count(*) AS n,
        count(*) FILTER (sentiment = 'Positive') AS n_positive,
        count(*) FILTER (sentiment = 'Negative') AS n_negative,
        count(*) / max(in_minute) AS voice_share
    FROM english
    JOIN track_matches USING (post_id, arrived_at)
    GROUP BY ALL
)
SELECT *, sum(n_positive - n_negative) OVER recent / sum(n) OVER recent AS net_recent
FROM minutes
WINDOW recent AS (PARTITION BY track_name ORDER BY minute_start RANGE INTERVAL 9 MINUTE PRECEDING)
