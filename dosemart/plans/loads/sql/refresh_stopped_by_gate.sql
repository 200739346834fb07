SELECT table_name, one.status AS first_status, two.status AS second_status, two.null_rows,
    CASE WHEN two.status = 'published' THEN two.row_count
         WHEN one.status = 'published' THEN one.row_count END AS readable_rows
FROM load_statuses one JOIN load_statuses two USING (table_name)
WHERE one.delivery = 'extract' AND two.delivery = 'both'
