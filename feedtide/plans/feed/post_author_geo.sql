SELECT
    post_id, ts, user_id, author.screen_name, author.followers, author.verified,
    geo IS NOT NULL AS has_geo, geo.lat, geo.lon
FROM posts
WHERE lang = 'en'
