WITH withdrawn AS (
    SELECT try_cast(body ->> '$.delete.post_id' AS BIGINT) AS post_id
    FROM line_kinds
    WHERE kind = 'delete' AND json_type(body, '$.delete.post_id') IN ('BIGINT', 'UBIGINT')
),
first_lines AS (
    SELECT
        try_cast(body ->> '$.post_id' AS BIGINT) AS post_id,
        time_bucket(INTERVAL 1 MINUTE, try_cast(body ->> '$.ts' AS TIMESTAMPTZ)) AS minute_start,
        try_cast(body ->> '$.user.user_id' AS BIGINT) AS user_id,
        string_split(body ->> '$.text', ' ') AS pieces
    FROM line_kinds
    WHERE kind = 'post' AND json_type(body, '$.text') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived_at, line_id) = 1
)
SELECT minute_start, hashtag, count(*) AS n, count(DISTINCT user_id) AS n_authors
FROM (
    SELECT minute_start, user_id, unnest(pieces) AS hashtag
    FROM first_lines
    ANTI JOIN withdrawn USING (post_id)
)
WHERE starts_with(hashtag, '#')
GROUP BY ALL
