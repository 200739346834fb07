SELECT patient_id, first_day, second_day, last_day,
    CASE WHEN second_day IS NOT NULL THEN 'complete' WHEN first_day IS NOT NULL THEN 'started' ELSE 'other' END AS status
FROM (SELECT paciente_id AS patient_id, max(dose_day) AS last_day FROM dated_doses GROUP BY ALL)
LEFT JOIN courses USING (patient_id)
