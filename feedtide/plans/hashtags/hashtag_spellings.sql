SELECT
    lower(regexp_extract(hashtag, '^#*([\pL\pM\p{Nd}_]*)', 1)) AS topic,
    sum(uses)::BIGINT AS n,
    count(*) AS n_spellings,
    first(hashtag ORDER BY uses DESC, hashtag) AS top_spelling,
    max(uses) AS top_n
FROM (SELECT hashtag, count(*) AS uses FROM tag_uses GROUP BY ALL)
WHERE topic <> ''
GROUP BY ALL
