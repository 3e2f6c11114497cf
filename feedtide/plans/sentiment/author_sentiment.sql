WITH authors AS (
    SELECT
        user_id,
        count(*) AS n_posts,
        count(*) FILTER (score > 0) AS n_positive,
        count(*) FILTER (score < 0) AS n_negative,
        sum(score)::BIGINT AS total_score,
        string_agg(
            CASE WHEN score > 0 THEN 'p' WHEN score < 0 THEN 'n' ELSE '' END, ''
            ORDER BY ts, post_id
        ) AS signs
    FROM first_posts
    GROUP BY ALL
)
SELECT
    * EXCLUDE (signs),
    greatest(len(regexp_extract_all(signs, 'p+|n+')) - 1, 0) AS n_flips,
    list_max(list_transform(string_split(signs, 'p'), lambda run: len(run))) AS longest_negative_run
FROM authors
