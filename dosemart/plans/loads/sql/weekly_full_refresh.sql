WITH outcome AS (SELECT bool_and(status = 'published') AS complete FROM load_statuses WHERE delivery = 'extract'),
report_sizes AS (
    SELECT 'institution_vaccine_report' AS product, count(*) AS size FROM (
        SELECT 1
        FROM facts JOIN institution_rows h ON health_institution_id = h.id JOIN vaccine_rows v ON vaccines_id = v.id
        GROUP BY CUBE (h.name, v.name))
    UNION ALL
    SELECT 'supplier_vaccine_report', count(*) FROM (
        SELECT 1 FROM facts JOIN vaccine_rows ON vaccines_id = id GROUP BY CUBE (supplier, name))
)
SELECT table_name AS product, status, CASE WHEN status = 'published' THEN row_count END AS row_count
FROM load_statuses WHERE delivery = 'extract'
UNION ALL
SELECT 'staging_immunization', 'published', count(*) FROM vaccination_records
UNION ALL
SELECT product, if((FROM outcome), 'published', 'skipped'), if((FROM outcome), size, NULL) FROM report_sizes
