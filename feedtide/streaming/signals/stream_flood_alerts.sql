WITH paced AS (
    SELECT
        user_id,
        arrived_at,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(arrived_at) RANGE 599999999 PRECEDING
        ) AS pace
    FROM posts
)
SELECT
    user_id,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at,
    count(*) AS n_rows,
    max(pace) AS peak_pace
FROM (
    SELECT *, count(*) FILTER (pace < 10) OVER (PARTITION BY user_id ORDER BY arrived_at) AS run
    FROM paced
)
WHERE pace >= 10
GROUP BY user_id, run
