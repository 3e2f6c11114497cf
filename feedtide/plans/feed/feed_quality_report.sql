SELECT
    time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start,
    count(*) AS n_rows,
    count(*) FILTER (delivery_no > 1) AS n_repeats,
    count(*) FILTER (regexp_full_match(coalesce(text, ''), '[ \t\n\x0B\f\r]*')) AS n_no_text,
    count(*) FILTER (coalesce(lang, '') IN ('', 'und')) AS n_no_lang,
    count(*) FILTER (author.screen_name IS NULL) AS n_no_author,
    count(*) FILTER (geo IS NOT NULL AND NOT has_position) AS n_bad_geo,
    count(*) FILTER (arrived_at > ts + INTERVAL 60 SECOND) AS n_late,
    count(*) FILTER (arrived_at < ts) AS n_early
FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY arrived_at) AS delivery_no
    FROM cut_rows
)
GROUP BY ALL
