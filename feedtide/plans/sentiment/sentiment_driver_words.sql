SELECT
    window_end,
    polarity,
    row_number() OVER (PARTITION BY window_end, polarity ORDER BY n DESC, word)::INTEGER AS place,
    word,
    n
FROM (
    SELECT
        time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS window_end,
        polarity,
        word,
        count(*) AS n
    FROM (SELECT arrived_at, unnest(stripped_words) AS word FROM cut_rows WHERE lang = 'en')
    JOIN polarities USING (word)
    GROUP BY ALL
)
QUALIFY place <= 10
