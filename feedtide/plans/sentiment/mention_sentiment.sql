SELECT
    handle,
    count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral,
    count(DISTINCT user_id) AS n_authors
FROM (SELECT unnest(handles) AS handle, * FROM first_posts)
WHERE lang = 'en' AND repost_of_id IS NULL
GROUP BY ALL
