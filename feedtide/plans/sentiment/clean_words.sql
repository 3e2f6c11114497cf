SELECT
    post_id,
    arrived_at,
    list_filter(stripped_words, lambda w: NOT list_contains(stop_list, w)) AS words,
    len(words)::INTEGER AS n_words
FROM cut_rows, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)
WHERE lang = 'en'
