SELECT table_name,
    CASE WHEN status = 'published' THEN if(place <= 3, 'first_run', 'restart') END AS published_by,
    CASE WHEN status = 'published' THEN row_count END AS published_rows
FROM load_statuses WHERE delivery = 'extract'
UNION ALL
SELECT 'staging_immunization', 'first_run', count(*) FROM vaccination_records
