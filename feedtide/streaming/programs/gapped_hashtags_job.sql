SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, hashtag) AS place
FROM (
    SELECT
        time_bucket(INTERVAL 20 SECOND, arrived_at) + INTERVAL 20 SECOND AS window_end,
        hashtag,
        count(*) AS n
    FROM tag_uses
    JOIN track_matches USING (post_id, arrived_at)
    WHERE track_name = 'capture' AND lang = 'en' AND arrived_at >= window_end - INTERVAL 5 SECOND
    GROUP BY ALL
)
