SELECT
    CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END
        AS strict_label,
    sentiment AS clean_label,
    count(*) AS n,
    count(*) / sum(count(*)) OVER () AS share,
    min(post_id) AS example_post_id
FROM first_posts
WHERE lang = 'en'
GROUP BY strict_label, clean_label
