SELECT foreign_key, missing_id, count(*) AS fact_count
FROM (
    FROM feed_facts UNPIVOT (
        missing_id FOR foreign_key IN (patient_id, health_institution_id, category_id, population_group_id, vaccines_id))
)
ANTI JOIN (FROM star_rows WHERE origin = 'extract') ON foreign_key = table_name || '_id' AND missing_id = cells['id']
GROUP BY ALL
