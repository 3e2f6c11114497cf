SELECT
    reply.post_id AS reply_id,
    parent.post_id AS parent_id,
    (epoch_us(reply.ts) - epoch_us(parent.ts)) // 1000 AS delay_ms,
    reply.score AS reply_score,
    parent.score AS parent_score
FROM first_posts AS reply
JOIN first_posts AS parent ON parent.post_id = reply.reply_to_id
WHERE parent.post_id <> reply.post_id
    AND reply.ts BETWEEN parent.ts AND parent.ts + INTERVAL 10 MINUTE
    AND reply.arrived_at BETWEEN parent.arrived_at - INTERVAL 30 MINUTE
        AND parent.arrived_at + INTERVAL 30 MINUTE
