WITH RECURSIVE reposts AS (
    SELECT user_id, repost_of_id AS original, ts FROM first_posts WHERE repost_of_id IS NOT NULL
),
together AS (
    SELECT DISTINCT own.user_id, other.user_id AS other_id, original
    FROM reposts AS own
    JOIN reposts AS other USING (original)
    WHERE own.user_id <> other.user_id AND abs(epoch_us(own.ts) - epoch_us(other.ts)) <= 60000000
),
links AS (
    SELECT user_id, other_id FROM together GROUP BY ALL HAVING count(*) >= 2
),
reached AS (
    SELECT DISTINCT user_id, user_id AS other_id FROM links
    UNION
    SELECT reached.user_id, links.other_id FROM reached JOIN links ON links.user_id = reached.other_id
)
SELECT
    user_id,
    n_originals,
    (SELECT count(DISTINCT original) FROM together WHERE user_id = accounts.user_id) AS n_together,
    (SELECT count(*) FROM links WHERE user_id = accounts.user_id) AS n_links,
    ring_id,
    ring_size
FROM (SELECT user_id, count(DISTINCT original) AS n_originals FROM reposts GROUP BY ALL) AS accounts
LEFT JOIN (SELECT user_id, min(other_id) AS ring_id, count(*) AS ring_size FROM reached GROUP BY ALL)
    USING (user_id)
