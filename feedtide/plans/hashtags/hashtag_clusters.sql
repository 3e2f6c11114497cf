WITH RECURSIVE sizes AS (
    SELECT hashtag, count(*) AS n FROM post_tags GROUP BY ALL
),
pairs AS (
    SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n_both
    FROM post_tags AS a
    JOIN post_tags AS b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag
    GROUP BY ALL
    HAVING n_both >= 2
),
links AS (
    SELECT tag_a, tag_b
    FROM pairs
    JOIN sizes AS a ON a.hashtag = tag_a
    JOIN sizes AS b ON b.hashtag = tag_b
    WHERE 20 * n_both >= a.n + b.n - n_both
),
reachable (origin, hashtag) AS (
    SELECT tag_a, tag_a FROM links
    UNION
    SELECT origin, tag_b FROM reachable JOIN links ON tag_a = hashtag
)
SELECT
    origin AS hashtag,
    max(n) FILTER (sizes.hashtag = origin) AS n_posts,
    first(sizes.hashtag ORDER BY n DESC, sizes.hashtag) AS lead_hashtag,
    count(*) AS cluster_size
FROM reachable
JOIN sizes USING (hashtag)
GROUP BY origin
