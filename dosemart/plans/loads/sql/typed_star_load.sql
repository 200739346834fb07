SELECT DISTINCT * FROM (
    SELECT patient_id,
        try_cast(regexp_extract(health_institution_id, '^-?\d{1,9}$') AS INT) AS health_institution_id,
        try_cast(regexp_extract(category_id, '^-?\d{1,9}$') AS INT) AS category_id,
        population_group_id,
        try_cast(regexp_extract(vaccines_id, '^-?\d{1,9}$') AS INT) AS vaccines_id,
        vaccines_dose, dose_day AS jab_date
    FROM facts JOIN dose_days USING (jab_date)
) WHERE COLUMNS(*) IS NOT NULL
