SELECT feed, field.key AS field_name,
    CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float' ELSE lower(field.type) END AS json_type,
    count(*) AS hit_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM hits, LATERAL json_each(source) AS field
GROUP BY ALL
