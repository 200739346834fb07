SELECT patient_id, count(*)::INT AS dose_count, max(dose_day) AS last_day,
    list(
        struct_pack(dose_day, vaccines_id, vaccines_dose, health_institution_id)
        ORDER BY dose_day NULLS FIRST, vaccines_id NULLS FIRST, vaccines_dose NULLS FIRST, health_institution_id NULLS FIRST
    ) AS doses
FROM (
    SELECT DISTINCT patient_id, dose_day, vaccines_id, vaccines_dose, health_institution_id
    FROM facts LEFT JOIN dose_days USING (jab_date) WHERE patient_id <> 'null'
)
GROUP BY ALL
