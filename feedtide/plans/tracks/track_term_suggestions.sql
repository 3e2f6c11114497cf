WITH candidates AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS n_hashtag
    FROM (SELECT post_id, unnest(list_distinct(pieces)) AS hashtag FROM first_posts)
    WHERE starts_with(hashtag, '#')
),
matches AS (
    SELECT post_id, track_name, count(*) OVER (PARTITION BY track_name) AS n_track
    FROM first_posts
    JOIN track_matches USING (post_id, arrived_at)
),
shared AS (
    SELECT track_name, hashtag, n_track, n_hashtag, count(*) AS n_both
    FROM matches
    JOIN candidates USING (post_id)
    ANTI JOIN (SELECT track_name, lower(term) AS hashtag FROM track_terms)
        USING (track_name, hashtag)
    GROUP BY ALL
)
SELECT
    track_name,
    row_number() OVER (PARTITION BY track_name ORDER BY overlap DESC, hashtag)::INTEGER AS place,
    hashtag, n_both, overlap
FROM (SELECT *, n_both / (n_track + n_hashtag - n_both) AS overlap FROM shared WHERE n_both >= 2)
QUALIFY place <= 10
