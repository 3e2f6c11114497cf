"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "posts": """
        post_id BIGINT,
        ts TIMESTAMP,
        arrived_at TIMESTAMP,
        user_id BIGINT,
        author STRUCT<screen_name: STRING, followers: BIGINT, verified: BOOLEAN>,
        geo STRUCT<lat: DOUBLE, lon: DOUBLE>,
        lang STRING,
        text STRING,
        reply_to_id BIGINT,
        repost_of_id BIGINT
    """,
    "feed_lines": "line_id BIGINT, connection_id BIGINT, arrived_at TIMESTAMP, payload STRING",
    "delete_notices": "post_id BIGINT, user_id BIGINT, noticed_at TIMESTAMP",
    "post_ratings": "rating_id BIGINT, post_id BIGINT, verdict STRING",
    "stop_words": "word STRING",
    "positive_words": "word STRING",
    "negative_words": "word STRING",
    "track_terms": "track_name STRING, term STRING",
    "word_edits": (
        "edit_id BIGINT, edited_at TIMESTAMP, list_name STRING, word STRING, edit_kind STRING"
    ),
}

# The arrival-time column of each table that can be streamed.
TIME_COLUMNS = {
    "posts": "arrived_at",
    "feed_lines": "arrived_at",
    "delete_notices": "noticed_at",
}
