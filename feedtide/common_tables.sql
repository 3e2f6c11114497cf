WITH polarities AS (
    SELECT word, max(polarity) AS polarity
    FROM (
        SELECT word, 1 AS polarity FROM positive_words
        UNION ALL
        SELECT word, -1 FROM negative_words
    )
    WHERE word NOT IN (SELECT word FROM stop_words)
    GROUP BY word
),
-- Every row of the feed, with its text cut up in all the ways that the queries need.
cut_rows AS (
    SELECT
        *,
        list_filter(
            string_split(coalesce(text, ''), ' '), lambda p: starts_with(p, '#')
        ) AS hashtags,
        regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n\x0B\f\r]') AS pieces,
        list_filter(
            string_split(lower(coalesce(text, '')), ' '), lambda p: regexp_full_match(p, '[a-z]+')
        ) AS plain_words,
        list_filter(
            list_transform(
                string_split(lower(coalesce(text, '')), ' '),
                lambda p: regexp_replace(
                    regexp_replace(p, '[.,!?"\n]', '', 'g'), '^[^a-z0-9_]|[^a-z0-9_]$', '', 'g'
                )
            ),
            lambda p: p <> ''
        ) AS stripped_words,
        list_distinct(
            list_transform(
                regexp_extract_all(coalesce(text, ''), '\B@([A-Za-z0-9_]+)', 1), lambda h: lower(h)
            )
        ) AS handles,
        coalesce(
            geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180
                AND NOT (geo.lat = 0 AND geo.lon = 0),
            false
        ) AS has_position
    FROM posts
),
-- The same without exact copies.
different_rows AS (
    SELECT * FROM cut_rows QUALIFY row_number() OVER (PARTITION BY post_id, arrived_at) = 1
),
plain_scores AS (
    SELECT post_id, arrived_at, sum(polarity) AS total
    FROM (SELECT post_id, arrived_at, unnest(plain_words) AS word FROM different_rows)
    JOIN polarities USING (word)
    GROUP BY ALL
),
stripped_scores AS (
    SELECT post_id, arrived_at, count_if(polarity = 1) AS n_up, count_if(polarity = -1) AS n_down
    FROM (SELECT post_id, arrived_at, unnest(stripped_words) AS word FROM different_rows)
    JOIN polarities USING (word)
    GROUP BY ALL
),
-- Every row of the feed with its score and its label.
deliveries AS (
    SELECT
        cut_rows.*,
        coalesce(total, 0)::INTEGER AS score,
        coalesce(n_up, 0)::INTEGER AS n_up,
        coalesce(n_down, 0)::INTEGER AS n_down,
        CASE sign(n_up - n_down) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END
            AS sentiment
    FROM cut_rows
    LEFT JOIN plain_scores USING (post_id, arrived_at)
    LEFT JOIN stripped_scores USING (post_id, arrived_at)
),
-- One row a post: its earliest delivery.
first_posts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived_at) = 1
),
-- Each post once for each of its different hashtags.
post_tags AS (
    SELECT unnest(list_distinct(hashtags)) AS hashtag, * FROM first_posts
),
-- Each delivery once for each occurrence of a hashtag.
tag_uses AS (
    SELECT unnest(hashtags) AS hashtag, post_id, ts, arrived_at, user_id, lang FROM cut_rows
),
-- The tracks that a delivery matches; exact copies share a row.
track_matches AS (
    SELECT post_id, arrived_at, track_name, list_sort(list(DISTINCT piece)) AS terms
    FROM (SELECT post_id, arrived_at, unnest(pieces) AS piece FROM different_rows)
    JOIN track_terms ON piece = lower(term) AND term <> ''
    GROUP BY ALL
),
-- From a pane's start to the ends of the thirty 60-second windows that hold it.
slides AS (
    SELECT 2 * step AS ahead, to_seconds(2 * step) AS slide FROM range(1, 31) AS steps (step)
),
-- Raw lines, with the payload as body where it is one JSON object, and then with their kind.
line_objects AS (
    SELECT
        *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM feed_lines
),
line_kinds AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(coalesce(payload, ''), '[ \t\n\x0B\f\r]*') THEN 'keep_alive'
            WHEN body IS NULL THEN 'malformed'
            WHEN json_type(body, '$.delete') <> 'NULL' THEN 'delete'
            WHEN json_type(body, '$.limit') <> 'NULL' THEN 'limit'
            WHEN json_type(body, '$.post_id') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(body ->> '$.post_id' AS BIGINT) IS NULL THEN 'bad_id'
            WHEN json_type(body, '$.user.user_id') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(body ->> '$.user.user_id' AS BIGINT) IS NULL THEN 'bad_user'
            WHEN NOT regexp_full_match(body ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
                OR try_strptime(body ->> '$.ts', '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'bad_time'
            WHEN (body ->> '$.text') IS NULL THEN 'no_text'
            ELSE 'post'
        END AS kind
    FROM line_objects
)
