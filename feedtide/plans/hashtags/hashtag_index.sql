SELECT
    unnest(hashtags) AS hashtag, post_id, ts, user_id,
    generate_subscripts(hashtags, 1)::INTEGER AS tag_no
FROM cut_rows
