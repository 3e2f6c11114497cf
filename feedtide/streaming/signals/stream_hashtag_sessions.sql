WITH uses AS (
    SELECT
        *,
        coalesce(
            arrived_at - INTERVAL 60 SECOND
                > lag(arrived_at) OVER (PARTITION BY hashtag ORDER BY arrived_at),
            true
        ) AS starts_wave
    FROM (SELECT unnest(list_distinct(hashtags)) AS hashtag, arrived_at, repost_of_id FROM cut_rows)
)
SELECT
    hashtag,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at,
    count(*) AS n,
    count(repost_of_id) AS n_reposts
FROM (
    SELECT *, sum(starts_wave::INTEGER) OVER (PARTITION BY hashtag ORDER BY arrived_at) AS wave
    FROM uses
)
GROUP BY hashtag, wave
