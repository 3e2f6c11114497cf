SELECT
    window_end,
    sentiment,
    count(*) FILTER (arrived_at < window_end + INTERVAL 30 SECOND) AS n_on_time,
    count(*) FILTER (arrived_at >= window_end + INTERVAL 30 SECOND) AS n_late
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end FROM deliveries
)
WHERE lang = 'en'
GROUP BY ALL
