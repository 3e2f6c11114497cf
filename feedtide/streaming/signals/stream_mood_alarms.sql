WITH minutes AS (
    SELECT
        track_name,
        time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start,
        count(*) FILTER (score < 0) / count(*) AS share
    FROM deliveries
    JOIN track_matches USING (post_id, arrived_at)
    WHERE lang = 'en'
    GROUP BY ALL
    HAVING count(*) >= 5
),
-- Bad minutes belong to one alarm if the same good minute is the next to follow them.
with_next_good AS (
    SELECT
        *,
        min(minute_start) FILTER (share <= 0.25)
            OVER (PARTITION BY track_name ORDER BY minute_start DESC) AS cleared_minute
    FROM minutes
)
SELECT track_name, min(minute_start) AS raised_minute, cleared_minute
FROM with_next_good
WHERE share >= 0.5
GROUP BY ALL
