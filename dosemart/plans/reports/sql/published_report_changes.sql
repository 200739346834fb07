WITH published AS (
    SELECT table_name, cells, bool_or(origin = 'extract') AS is_old
    FROM star_rows WHERE origin IN ('extract', 'feed') AND NOT has_null GROUP BY ALL
),
doses AS (
    SELECT f.cells['health_institution_id'] AS site, v.cells['supplier'] AS supplier, v.cells['name'] AS product,
        f.is_old AS old_fact, v.is_old AS old_rows
    FROM published f JOIN published v ON f.cells['vaccines_id'] = v.cells['id']
    WHERE f.table_name = 'immunization' AND v.table_name = 'vaccines'
),
combinations AS (
    SELECT 'supplier' AS report, '# Total Supplier' AS label, supplier AS subject, product, old_fact, old_rows FROM doses
    UNION ALL
    SELECT 'institution', '# Total Institution', cells['name'], product, old_fact, old_rows AND is_old
    FROM doses JOIN published ON site = cells['id'] WHERE table_name = 'health_institution'
)
SELECT report, ['detail', 'name', 'vaccine', 'all'][1 + grouping(subject, product)] AS level,
    coalesce(subject, label) AS name, coalesce(product, '# Total Vaccines') AS vaccine,
    count(*) FILTER (old_fact AND old_rows) AS total_before, count(*) AS total_after,
    count(*) FILTER (NOT old_fact) AS from_new_facts,
    count(*) FILTER (old_fact AND NOT old_rows) AS from_new_descriptions
FROM combinations GROUP BY report, label, CUBE (subject, product)
