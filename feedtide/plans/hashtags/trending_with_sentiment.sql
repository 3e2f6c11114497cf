WITH uses AS (
    SELECT unnest(list_distinct(hashtags)) AS hashtag, arrived_at, sentiment
    FROM deliveries
    WHERE lang = 'en'
)
SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag)::INTEGER AS place,
    hashtag, n, n_positive, n_negative
FROM (
    SELECT
        time_bucket(INTERVAL 2 SECOND, arrived_at) + slide AS window_end,
        hashtag,
        count(*) AS n,
        count(*) FILTER (sentiment = 'Positive') AS n_positive,
        count(*) FILTER (sentiment = 'Negative') AS n_negative
    FROM uses, slides
    GROUP BY ALL
)
QUALIFY place <= 10
