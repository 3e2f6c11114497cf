WITH placed AS (
    SELECT
        ts,
        hashtags,
        last_value(CASE WHEN has_position THEN geo END IGNORE NULLS)
            OVER (PARTITION BY user_id ORDER BY ts, post_id) AS fix
    FROM first_posts
),
counts AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
        floor(fix.lat)::INTEGER AS cell_lat,
        floor(fix.lon)::INTEGER AS cell_lon,
        hashtag,
        count(*) AS n
    FROM (SELECT ts, fix, unnest(list_distinct(hashtags)) AS hashtag FROM placed)
    WHERE fix IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour_start, cell_lat, cell_lon,
    row_number() OVER (
        PARTITION BY hour_start, cell_lat, cell_lon ORDER BY n DESC, hashtag
    )::INTEGER AS place,
    hashtag, n
FROM counts
QUALIFY place <= 10
