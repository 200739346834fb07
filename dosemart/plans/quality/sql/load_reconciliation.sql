SELECT table_name, (SELECT count(*) FROM vaccination_records) AS source_rows,
    (SELECT count(*) FROM vaccination_records) - coalesce(sum(copies), 0)::BIGINT AS dropped_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS merged_rows, count(cells) AS table_rows
FROM star_tables LEFT JOIN (FROM star_rows WHERE origin = 'extract') USING (table_name) GROUP BY table_name
UNION ALL
SELECT 'staging_immunization', count(*), 0, 0, count(*) FROM vaccination_records
