WITH published AS (SELECT DISTINCT table_name, cells FROM star_rows WHERE origin IN ('extract', 'feed') AND NOT has_null),
ids AS (SELECT table_name, cells['id'] AS id, count(*) AS descriptions FROM published WHERE id IS NOT NULL GROUP BY ALL),
used AS (
    SELECT unnest(map_keys(cells)[:5])[:-4] AS table_name, unnest(map_values(cells)[:5]) AS id
    FROM published WHERE published.table_name = 'immunization'
)
SELECT table_name,
    (SELECT count(*) FROM published WHERE table_name = t.table_name) AS row_count,
    0::BIGINT AS null_rows, 0::BIGINT AS repeated_rows,
    (SELECT count(*) FROM ids WHERE table_name = t.table_name AND descriptions > 1) AS ambiguous_ids,
    (SELECT count(*) FROM ids ANTI JOIN used USING (table_name, id) WHERE table_name = t.table_name) AS unused_ids,
    (SELECT count(*) FROM used ANTI JOIN ids USING (table_name, id) WHERE table_name = t.table_name) AS orphan_facts
FROM star_tables t
