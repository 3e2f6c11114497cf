SELECT
    floor(geo.lat)::INTEGER AS cell_lat,
    floor(geo.lon)::INTEGER AS cell_lon,
    count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral,
    count(DISTINCT user_id) AS n_authors
FROM first_posts
WHERE lang = 'en' AND has_position
GROUP BY ALL
