SELECT
    hashtag,
    count(*) AS n,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at,
    sum(pow(0.5, (epoch_us(last_use) - epoch_us(arrived_at)) / 60e6)) AS heat
FROM (SELECT *, max(arrived_at) OVER (PARTITION BY hashtag) AS last_use FROM tag_uses)
GROUP BY ALL
