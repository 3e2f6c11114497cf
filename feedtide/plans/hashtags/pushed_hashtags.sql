WITH own_posts AS (
    SELECT post_id, ts, user_id, text, hashtags
    FROM first_posts
    WHERE repost_of_id IS NULL AND len(hashtags) > 0
),
judged AS (
    SELECT post.post_id, count(DISTINCT other.user_id) >= 5 AS is_pasted
    FROM own_posts AS post
    JOIN own_posts AS other
        ON other.text = post.text
        AND other.ts BETWEEN post.ts - INTERVAL 5 MINUTE AND post.ts + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT
    hashtag,
    count(*) AS n_posts,
    count(*) FILTER (is_pasted) AS n_pasted,
    count(DISTINCT user_id) FILTER (is_pasted) AS n_accounts,
    min(ts) FILTER (is_pasted) AS first_pasted_ts
FROM post_tags
JOIN judged USING (post_id)
GROUP BY hashtag
HAVING n_pasted > 0
