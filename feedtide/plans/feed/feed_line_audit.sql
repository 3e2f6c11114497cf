SELECT
    connection_id,
    kind,
    count(*) AS n_lines,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS n_bytes,
    min(line_id) AS first_line_id
FROM line_kinds
GROUP BY ALL
