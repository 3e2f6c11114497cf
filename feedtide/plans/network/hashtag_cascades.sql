WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (ORDER BY ts, post_id) AS turn FROM first_posts
),
adoptions AS (
    SELECT hashtag, user_id, min(ts) AS adopted_ts, min(turn) AS turn
    FROM (SELECT unnest(hashtags) AS hashtag, user_id, ts, turn FROM ordered)
    GROUP BY ALL
),
contacts AS (
    SELECT reaction.user_id, reaction.turn, ordered.user_id AS other_id
    FROM (SELECT user_id, turn, unnest([reply_to_id, repost_of_id]) AS post_id FROM ordered) AS reaction
    JOIN ordered USING (post_id)
    WHERE reaction.user_id <> ordered.user_id
),
sources AS (
    SELECT own.hashtag, own.user_id, first(other_id ORDER BY contacts.turn DESC, other_id) AS source_id
    FROM adoptions AS own
    JOIN contacts ON contacts.user_id = own.user_id AND contacts.turn <= own.turn
    JOIN adoptions AS other
        ON other.user_id = other_id AND other.hashtag = own.hashtag AND other.turn < contacts.turn
    GROUP BY ALL
),
traced AS (
    SELECT hashtag, user_id, user_id AS seed_id, 0 AS depth
    FROM adoptions
    ANTI JOIN sources USING (hashtag, user_id)
    UNION ALL
    SELECT sources.hashtag, sources.user_id, seed_id, depth + 1
    FROM traced
    JOIN sources ON sources.hashtag = traced.hashtag AND source_id = traced.user_id
)
SELECT hashtag, user_id, adopted_ts, source_id, seed_id, depth
FROM adoptions
JOIN traced USING (hashtag, user_id)
LEFT JOIN sources USING (hashtag, user_id)
