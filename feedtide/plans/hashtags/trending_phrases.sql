WITH words AS (
    SELECT
        post_id,
        time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
        unnest(stripped_words) AS word,
        generate_subscripts(stripped_words, 1) AS word_no
    FROM first_posts
    WHERE lang = 'en'
),
phrases AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY post_id ORDER BY word_no) AS phrase
    FROM words
    WHERE word NOT IN (SELECT word FROM stop_words)
),
counts AS (
    SELECT window_start, phrase, count(DISTINCT post_id) AS n
    FROM phrases
    WHERE phrase IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT counts.*, counts.n - coalesce(before.n, 0) AS gain
    FROM counts
    LEFT JOIN counts AS before
        ON before.phrase = counts.phrase
        AND before.window_start = counts.window_start - INTERVAL 10 MINUTE
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, phrase)::INTEGER AS place,
    phrase, n, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
