SELECT
    post_id,
    arrived_at,
    n_up AS n_positive,
    n_down AS n_negative,
    len(list_filter(stripped_words, lambda w: NOT list_contains(stop_list, w)))::INTEGER
        - n_up - n_down AS n_neutral,
    sentiment
FROM deliveries, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
WHERE lang = 'en'
