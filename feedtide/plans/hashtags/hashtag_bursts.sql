SELECT
    minute_start,
    hashtag,
    n,
    coalesce(
        sum(n) OVER (
            in_time RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
        ),
        0
    )::BIGINT AS prior_n,
    row_number() OVER in_time = 1 AS is_new
FROM (
    SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start, hashtag, count(*) AS n
    FROM post_tags
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY hashtag ORDER BY minute_start)
QUALIFY n >= 5 AND 2 * n >= prior_n
