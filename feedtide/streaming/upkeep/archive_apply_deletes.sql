SELECT post_id, ts, user_id, text, NULL::TIMESTAMPTZ AS deleted_at
FROM first_posts
WHERE post_id NOT IN (SELECT post_id FROM delete_notices)
UNION ALL
SELECT post_id, NULL, NULL, NULL, min(noticed_at)
FROM delete_notices
GROUP BY post_id
