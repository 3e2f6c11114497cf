WITH named AS (
    SELECT
        user_id, ts, post_id, author.screen_name,
        author.screen_name IS DISTINCT FROM lag(author.screen_name) OVER in_time AS is_new
    FROM first_posts
    WHERE author.screen_name IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY ts, post_id)
),
numbered AS (
    SELECT *, (count_if(is_new) OVER (PARTITION BY user_id ORDER BY ts, post_id))::INTEGER AS version
    FROM named
),
periods AS (
    SELECT
        user_id, version, screen_name,
        min(ts) AS valid_from,
        lead(min(ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
        count(*) AS n_posts
    FROM numbered
    GROUP BY user_id, version, screen_name
)
SELECT periods.*, count(handle) AS n_mentions
FROM periods
LEFT JOIN (SELECT unnest(handles) AS handle, ts FROM first_posts)
    ON handle = lower(screen_name)
    AND (version = 1 OR ts >= valid_from)
    AND (valid_to IS NULL OR ts < valid_to)
GROUP BY ALL
