SELECT
    time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
    sentiment,
    count(*) AS n,
    count(DISTINCT time_bucket(INTERVAL 30 MINUTE, arrived_at)) AS n_loads,
    max(time_bucket(INTERVAL 30 MINUTE, arrived_at) + INTERVAL 30 MINUTE) AS last_load_end
FROM first_posts
WHERE lang = 'en'
GROUP BY ALL
