WITH cell_values AS (
    SELECT table_name, cells['id'] AS id, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS value
    FROM star_rows WHERE origin = 'extract' AND table_name <> 'immunization'
),
varieties AS (
    SELECT table_name, id, column_name, count(*) AS row_count FROM cell_values
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT table_name, id, row_count, list(column_name ORDER BY column_name) AS differing_columns
FROM varieties GROUP BY ALL
