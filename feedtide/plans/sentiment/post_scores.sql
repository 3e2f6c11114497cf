SELECT
    post_id,
    arrived_at,
    len(list_filter(plain_words, lambda w: NOT list_contains(stop_list, w)))::INTEGER AS n_words,
    score
FROM deliveries, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
WHERE score <> 0
