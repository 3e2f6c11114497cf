WITH words AS (
    SELECT post_id, word, word IN (SELECT word FROM polarities) AS is_hit
    FROM (SELECT post_id, unnest(plain_words) AS word FROM first_posts)
    WHERE word NOT IN (SELECT word FROM stop_words)
)
SELECT
    coalesce(nullif(lang, ''), 'und') AS lang,
    count(DISTINCT post_id) AS n_posts,
    count(DISTINCT post_id) FILTER (word IS NOT NULL) AS n_with_words,
    count(DISTINCT post_id) FILTER (is_hit) AS n_with_hits,
    count(word) AS n_words,
    count(word) FILTER (is_hit) AS n_hits,
    count(DISTINCT word) FILTER (is_hit) AS n_entries_used
FROM first_posts
LEFT JOIN words USING (post_id)
GROUP BY 1
