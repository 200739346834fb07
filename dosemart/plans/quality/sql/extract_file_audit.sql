WITH files AS (
    SELECT file_name, coalesce(names, []) AS header, (SELECT list(field_name) FROM column_contract) AS required,
        count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '') AS data_lines,
        count(*) FILTER (line_no > 1 AND trim(line, ' ') = '') AS blank_lines,
        count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '' AND len(fields) < len(names)) AS short_lines,
        count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '' AND len(fields) > coalesce(len(names), 0)) AS long_lines
    FROM split_lines LEFT JOIN headers USING (file_name) GROUP BY file_name, names
)
SELECT file_name, list_has_all(header, required) AS accepted,
    list_sort(list_filter(required, lambda name: name NOT IN header)) AS missing_columns,
    list_sort(list_distinct(list_filter(header, lambda name: name NOT IN required))) AS extra_columns,
    data_lines, blank_lines, short_lines, long_lines
FROM files
