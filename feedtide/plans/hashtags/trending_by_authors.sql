SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY n_authors DESC, hashtag)::INTEGER AS place,
    hashtag, n_authors, n
FROM (
    SELECT
        time_bucket(INTERVAL 2 SECOND, arrived_at) + slide AS window_end,
        hashtag,
        count(DISTINCT user_id) AS n_authors,
        count(*) AS n
    FROM tag_uses, slides
    GROUP BY ALL
)
QUALIFY place <= 10
