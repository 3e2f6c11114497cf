WITH matching AS (
    SELECT
        track_name, user_id, score,
        time_bucket(INTERVAL 30 MINUTE, ts) AS period_start,
        min(period_start) OVER (PARTITION BY track_name, user_id) AS cohort_start
    FROM first_posts
    JOIN track_matches USING (post_id, arrived_at)
),
cohorts AS (
    SELECT track_name, cohort_start, count(DISTINCT user_id) AS n_members FROM matching GROUP BY ALL
)
SELECT
    track_name,
    cohort_start,
    period_start,
    count(DISTINCT user_id) AS n_active,
    count(*) AS n_posts,
    sum(score)::BIGINT AS total_score,
    count(DISTINCT user_id) / any_value(n_members) AS retention
FROM matching
JOIN cohorts USING (track_name, cohort_start)
GROUP BY ALL
