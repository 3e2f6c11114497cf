WITH profiles AS (
    SELECT DISTINCT ON (user_id) user_id, author.*, ts AS profile_ts
    FROM posts
    WHERE author IS NOT NULL
    ORDER BY ts DESC, post_id DESC, arrived_at DESC
),
positions AS (
    SELECT DISTINCT ON (user_id) user_id, geo.*
    FROM cut_rows
    WHERE has_position
    ORDER BY ts DESC, post_id DESC, arrived_at DESC
)
SELECT user_id, screen_name, followers, verified, profile_ts, lat, lon, first_ts, last_ts
FROM (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM posts GROUP BY ALL)
LEFT JOIN profiles USING (user_id)
LEFT JOIN positions USING (user_id)
