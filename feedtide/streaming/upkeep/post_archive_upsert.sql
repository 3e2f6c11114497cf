SELECT
    post_id, ts, user_id, lang, text,
    min(arrived_at) OVER one_post AS first_arrived_at,
    arrived_at AS last_arrived_at,
    count(DISTINCT arrived_at) OVER one_post AS n_deliveries
FROM posts
WINDOW one_post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (one_post ORDER BY arrived_at DESC) = 1
