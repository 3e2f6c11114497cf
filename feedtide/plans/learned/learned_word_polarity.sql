WITH decided AS (
    SELECT
        stripped_words,
        sentiment = 'Positive' AS is_positive,
        count(*) FILTER (sentiment = 'Positive') OVER () AS all_positive,
        count(*) FILTER (sentiment = 'Negative') OVER () AS all_negative
    FROM first_posts
    WHERE lang = 'en' AND sentiment <> 'Neutral'
)
SELECT
    word,
    count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    ((n_positive + 1) / (all_positive + 2)) / ((n_negative + 1) / (all_negative + 2)) AS lean
FROM (SELECT unnest(list_distinct(stripped_words)) AS word, * FROM decided)
WHERE word NOT IN (FROM stop_words UNION FROM positive_words UNION FROM negative_words)
GROUP BY word, all_positive, all_negative
HAVING count(*) >= 5
