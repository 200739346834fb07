WITH sizes AS (
    SELECT table_name,
        count(*) FILTER (origin = 'extract' AND NOT has_null) AS rows_before,
        count(*) FILTER (origin = 'feed' AND has_null) AS rows_rejected,
        count(DISTINCT cells) FILTER (origin IN ('extract', 'feed') AND NOT has_null) AS rows_after
    FROM star_tables LEFT JOIN star_rows USING (table_name) GROUP BY ALL
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_rejected, rows_after FROM sizes
