WITH busy AS (
    SELECT
        time_bucket(INTERVAL 2 SECOND, arrived_at) + INTERVAL 2 SECOND AS batch_end,
        count(*) AS n_rows,
        count(*) FILTER (lang = 'en') AS n_english,
        sum(strlen(text)) AS n_bytes
    FROM posts
    GROUP BY ALL
),
ticks AS (
    SELECT unnest(generate_series(min(batch_end), max(batch_end), INTERVAL 2 SECOND)) AS batch_end
    FROM busy
)
SELECT
    ticks.batch_end,
    coalesce(own.n_rows, 0) AS n_rows,
    coalesce(own.n_english, 0) AS n_english,
    coalesce(own.n_bytes, 0)::BIGINT AS n_bytes,
    coalesce((epoch(ticks.batch_end) - epoch(before.batch_end)) / 2 - 1, 0)::BIGINT AS idle_batches
FROM ticks
LEFT JOIN busy AS own ON own.batch_end = ticks.batch_end
ASOF LEFT JOIN busy AS before ON ticks.batch_end > before.batch_end
