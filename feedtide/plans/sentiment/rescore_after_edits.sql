WITH changes AS (
    SELECT list_name, word, edited_at, edit_id, edit_kind = 'add' AS is_listed
    FROM word_edits
    WHERE edit_kind IN ('add', 'remove')
    UNION ALL SELECT 'stop', word, TIMESTAMPTZ '-infinity', 0, true FROM stop_words
    UNION ALL SELECT 'positive', word, TIMESTAMPTZ '-infinity', 0, true FROM positive_words
    UNION ALL SELECT 'negative', word, TIMESTAMPTZ '-infinity', 0, true FROM negative_words
),
memberships AS (
    SELECT post_id, arrived_at, word_no, list_name
    FROM (
        SELECT
            post_id, arrived_at,
            unnest(plain_words) AS word,
            generate_subscripts(plain_words, 1) AS word_no
        FROM different_rows
    )
    JOIN changes USING (word)
    GROUP BY ALL
    HAVING last(is_listed ORDER BY edited_at, edit_id)
),
word_scores AS (
    SELECT
        post_id, arrived_at, word_no,
        CASE
            WHEN bool_or(list_name = 'stop') THEN 0
            WHEN bool_or(list_name = 'positive') THEN 1
            WHEN bool_or(list_name = 'negative') THEN -1
            ELSE 0
        END AS polarity
    FROM memberships
    GROUP BY post_id, arrived_at, word_no
),
edited_scores AS (
    SELECT post_id, arrived_at, sum(polarity)::INTEGER AS edited FROM word_scores GROUP BY ALL
)
SELECT post_id, score AS old_score, coalesce(edited, 0) AS new_score
FROM first_posts
LEFT JOIN edited_scores USING (post_id, arrived_at)
WHERE old_score <> new_score
