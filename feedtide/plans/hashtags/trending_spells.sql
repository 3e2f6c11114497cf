WITH counts AS (
    SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) + slide AS window_end, hashtag, count(*) AS n
    FROM tag_uses, slides
    GROUP BY ALL
),
top AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag) AS place
    FROM counts
    QUALIFY place <= 10
),
entries AS (
    SELECT
        *,
        lag(window_end) OVER (PARTITION BY hashtag ORDER BY window_end)
            IS DISTINCT FROM window_end - INTERVAL 2 SECOND AS enters
    FROM top
)
SELECT
    hashtag,
    min(window_end) AS first_end,
    max(window_end) AS last_end,
    min(place)::INTEGER AS best_place,
    max(n) AS peak_n
FROM (
    SELECT *, sum(enters::INTEGER) OVER (PARTITION BY hashtag ORDER BY window_end) AS spell
    FROM entries
)
GROUP BY hashtag, spell
