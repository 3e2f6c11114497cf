WITH batched AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS batch_end
    FROM deliveries
),
batches AS (
    SELECT unnest(generate_series(min(batch_end), max(batch_end), INTERVAL 5 SECOND)) AS batch_end
    FROM batched
),
lines AS (
    SELECT
        batch_end,
        row_number() OVER (PARTITION BY batch_end ORDER BY arrived_at, post_id) AS place,
        printf(
            '[ %s%2d%s ] %s...',
            chr(27) || if(score > 0, '[32m', '[31m'), score, chr(27) || '[0m',
            split_part(text, chr(10), 1)[1:80]
        ) AS line
    FROM batched
    WHERE score <> 0
    QUALIFY place <= 11
)
SELECT
    batch_end,
    concat_ws(
        chr(10),
        repeat('-', 43),
        'Time: ' || epoch_ms(batch_end) || ' ms',
        repeat('-', 43),
        string_agg(if(place > 10, '...', line), chr(10) ORDER BY place),
        chr(10)
    ) AS printed
FROM batches
LEFT JOIN lines USING (batch_end)
GROUP BY batch_end
