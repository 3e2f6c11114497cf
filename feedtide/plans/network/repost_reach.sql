WITH reposts AS (
    SELECT
        repost_of_id AS original_id, user_id, ts, author.followers,
        row_number() OVER (
            PARTITION BY repost_of_id, user_id ORDER BY author.followers DESC NULLS LAST
        ) = 1 AS is_widest
    FROM first_posts
    WHERE repost_of_id IS NOT NULL
)
SELECT
    original_id,
    count(*) AS n_reposts,
    count(DISTINCT user_id) AS n_authors,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    coalesce(sum(followers) FILTER (is_widest), 0)::BIGINT AS reach,
    (SELECT score FROM first_posts WHERE post_id = original_id) AS score
FROM reposts
GROUP BY original_id
