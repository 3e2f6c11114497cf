SELECT
    hashtag,
    count(*) AS n_posts,
    min(ts) AS first_ts,
    first(user_id ORDER BY ts, post_id) AS first_user_id,
    list(ts ORDER BY ts)[(count(*) + 1) // 2] AS half_ts,
    max(ts) AS last_ts,
    first(minute_start ORDER BY in_minute DESC, minute_start) AS peak_minute,
    max(in_minute) AS peak_posts
FROM (
    SELECT
        hashtag, post_id, ts, user_id,
        time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
        count(*) OVER (PARTITION BY hashtag, minute_start) AS in_minute
    FROM post_tags
)
GROUP BY hashtag
