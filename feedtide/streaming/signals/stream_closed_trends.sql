WITH timely AS (
    SELECT ts, hashtags
    FROM cut_rows
    WHERE arrived_at BETWEEN ts - INTERVAL 30 SECOND AND ts + INTERVAL 30 SECOND
),
counts AS (
    SELECT time_bucket(INTERVAL 2 SECOND, ts) + slide AS window_end, hashtag, count(*) AS n
    FROM (SELECT ts, unnest(hashtags) AS hashtag FROM timely), slides
    GROUP BY ALL
)
SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag)::INTEGER AS place,
    hashtag,
    n,
    count(*) OVER (PARTITION BY window_end) AS total_tags
FROM counts
WHERE window_end <= (SELECT max(ts) - INTERVAL 60 SECOND FROM timely)
QUALIFY place <= 10
