WITH checks AS (SELECT table_name, unnest(['raw', 'extract']) AS origin FROM star_tables)
SELECT if(origin = 'raw', 'raw', 'staged') AS stage, table_name,
    count(cells) AS row_count, count(*) FILTER (has_null) AS null_rows,
    list_sort(list_distinct(flatten(list(list_filter(map_keys(cells), lambda name: cells[name] IS NULL))))) AS null_columns,
    row_count > 0 AS has_content, row_count > 0 AND null_rows = 0 AS passed
FROM checks LEFT JOIN star_rows USING (table_name, origin) GROUP BY origin, table_name
