WITH hits AS (
    SELECT track_name, unnest(terms) AS term, len(terms) AS n_terms
    FROM first_posts
    JOIN track_matches USING (post_id, arrived_at)
)
SELECT track_name, term, count(n_terms) AS n_posts, count(*) FILTER (n_terms = 1) AS n_alone
FROM (SELECT DISTINCT track_name, lower(term) AS term FROM track_terms WHERE term <> '')
LEFT JOIN hits USING (track_name, term)
GROUP BY ALL
