SELECT
    time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS batch_end,
    row_number() OVER (PARTITION BY batch_end ORDER BY arrived_at, post_id)::INTEGER AS place,
    post_id,
    score,
    printf(
        '[ %s%2d%s ] %s...',
        chr(27) || if(score > 0, '[32m', '[31m'), score, chr(27) || '[0m',
        split_part(text, chr(10), 1)[1:80]
    ) AS line,
    count(*) OVER (PARTITION BY batch_end) > 10 AS has_more
FROM deliveries
WHERE score <> 0
QUALIFY place <= 10
