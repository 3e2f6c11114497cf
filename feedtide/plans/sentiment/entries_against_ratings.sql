WITH truths AS (
    SELECT post_id, verdict AS truth
    FROM post_ratings
    WHERE verdict IN ('Positive', 'Negative', 'Neutral')
    GROUP BY post_id, verdict
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY post_id)
),
uses AS (
    SELECT unnest(list_distinct(stripped_words)) AS word, truth
    FROM first_posts
    JOIN truths USING (post_id)
    WHERE lang = 'en'
)
SELECT
    word,
    polarity,
    count(*) AS n_rated,
    count(*) FILTER (truth = if(polarity > 0, 'Positive', 'Negative')) AS n_confirmed,
    count(*) FILTER (truth = if(polarity > 0, 'Negative', 'Positive')) AS n_contradicted
FROM uses
JOIN polarities USING (word)
GROUP BY word, polarity
