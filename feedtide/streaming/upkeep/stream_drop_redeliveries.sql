SELECT *
FROM (SELECT DISTINCT post_id, arrived_at, user_id, lang, text FROM posts)
QUALIFY coalesce(
    lag(arrived_at) OVER (PARTITION BY post_id ORDER BY arrived_at) + INTERVAL 10 MINUTE
        < arrived_at,
    true
)
