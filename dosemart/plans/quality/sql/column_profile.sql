WITH cells AS (FROM vaccination_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
tops AS (
    SELECT DISTINCT ON (column_name) column_name, value AS top_value, count(*) AS top_count
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value ORDER BY top_count DESC, top_value
)
SELECT names.column_name, names.column_name IN (SELECT field_name FROM column_contract) AS in_contract,
    count(cells.column_name) - count(value) AS null_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (value = 'null') AS null_text_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length, any_value(top_value) AS top_value, coalesce(max(top_count), 0) AS top_count
FROM (DESCRIBE vaccination_records) AS names
LEFT JOIN cells ON names.column_name = cells.column_name
LEFT JOIN tops ON names.column_name = tops.column_name
GROUP BY names.column_name
