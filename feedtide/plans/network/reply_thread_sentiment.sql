WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT post.post_id, post.user_id, post.score, parent.post_id AS parent_id
    FROM first_posts AS post
    LEFT JOIN first_posts AS parent
        ON parent.post_id = post.reply_to_id AND parent.post_id < post.post_id
),
members AS (
    SELECT post_id AS root_id, 0 AS depth, * FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT root_id, depth + 1, nodes.* FROM members JOIN nodes ON nodes.parent_id = members.post_id
)
SELECT
    root_id,
    count(*) AS n_posts,
    count(DISTINCT user_id) AS n_authors,
    max(depth) AS max_depth,
    max(score) FILTER (depth = 0) AS root_score,
    sum(score) FILTER (depth > 0)::BIGINT AS replies_score
FROM members
GROUP BY root_id
HAVING n_posts >= 2
