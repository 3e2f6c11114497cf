WITH labels (name) AS (
    VALUES ('Positive'), ('Negative'), ('Neutral')
),
truths AS (
    SELECT post_id, verdict AS truth
    FROM post_ratings
    WHERE verdict IN (SELECT name FROM labels)
    GROUP BY post_id, verdict
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY post_id)
),
judged AS (
    SELECT sentiment AS given, truth FROM first_posts JOIN truths USING (post_id) WHERE lang = 'en'
)
SELECT
    name AS sentiment,
    count(*) FILTER (given = name) AS n_labelled,
    count(*) FILTER (truth = name) AS n_true,
    count(*) FILTER (given = name AND truth = name) AS n_right,
    n_right / nullif(n_labelled, 0) AS label_precision,
    n_right / nullif(n_true, 0) AS label_recall
FROM labels
LEFT JOIN judged ON true
GROUP BY name
