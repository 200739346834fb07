SELECT table_name, status, CASE WHEN status = 'published' THEN row_count END AS published_rows
FROM load_statuses WHERE delivery = 'files'
UNION ALL
SELECT 'staging_immunization', 'published', count(*) FROM file_records
