SELECT
    line_id,
    arrived_at,
    try_cast(body ->> '$.post_id' AS BIGINT) AS post_id,
    try_cast(body ->> '$.ts' AS TIMESTAMPTZ) AS ts,
    try_cast(body ->> '$.user.user_id' AS BIGINT) AS user_id,
    body ->> '$.user.screen_name' AS screen_name,
    try_cast(body ->> '$.user.followers' AS BIGINT) AS followers,
    try_cast(body ->> '$.user.verified' AS BOOLEAN) AS verified,
    try_cast(body ->> '$.geo.lat' AS DOUBLE) AS lat,
    try_cast(body ->> '$.geo.lon' AS DOUBLE) AS lon,
    body ->> '$.lang' AS lang,
    body ->> '$.text' AS text
FROM line_kinds
WHERE kind = 'post'
