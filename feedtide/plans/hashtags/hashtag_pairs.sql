WITH sizes AS (
    SELECT hashtag, count(*) AS n FROM post_tags GROUP BY ALL
),
pairs AS (
    SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n_both
    FROM post_tags AS a
    JOIN post_tags AS b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
    GROUP BY ALL
    HAVING n_both >= 2
)
SELECT
    pairs.*,
    a.n AS n_a,
    b.n AS n_b,
    n_both * (SELECT count(DISTINCT post_id) FROM post_tags) / (a.n * b.n) AS lift
FROM pairs
JOIN sizes AS a ON a.hashtag = tag_a
JOIN sizes AS b ON b.hashtag = tag_b
