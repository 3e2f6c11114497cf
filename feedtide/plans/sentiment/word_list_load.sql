SELECT
    word,
    word IN (SELECT word FROM stop_words) AS is_stop,
    word IN (SELECT word FROM positive_words) AS is_positive,
    word IN (SELECT word FROM negative_words) AS is_negative,
    coalesce(polarity, 0) AS polarity,
    regexp_full_match(word, '[a-z]+') AS is_plain
FROM (FROM stop_words UNION FROM positive_words UNION FROM negative_words)
LEFT JOIN polarities USING (word)
