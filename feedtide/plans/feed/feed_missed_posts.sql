WITH notices AS (
    SELECT *, try_cast(body ->> '$.limit.missed' AS BIGINT) AS missed
    FROM line_objects
    WHERE json_type(body, '$.limit.missed') IN ('BIGINT', 'UBIGINT') AND missed >= 0
),
gains AS (
    SELECT *, greatest(missed - coalesce(max(missed) OVER earlier, 0), 0) AS gain
    FROM notices
    WINDOW earlier AS (
        PARTITION BY connection_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    connection_id,
    time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start,
    count(*) AS n_notices,
    count(*) FILTER (gain = 0) AS n_stale,
    sum(gain)::BIGINT AS n_missed
FROM gains
GROUP BY ALL
