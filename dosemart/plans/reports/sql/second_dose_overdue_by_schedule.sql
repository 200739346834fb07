WITH known AS (FROM dated_doses WHERE dose_day <= DATE '2021-12-01')
SELECT patient_id, first_vaccine AS vaccines_id, first_day,
    first_day + if(vacina_codigo IS NULL, 90, intervalo_dias) AS due_day, (DATE '2021-12-01' - due_day)::INT AS days_overdue
FROM first_doses LEFT JOIN vaccine_schedule ON first_vaccine = vacina_codigo
WHERE days_overdue > 0 AND first_day <= DATE '2021-12-01'
    AND NOT EXISTS (FROM known WHERE paciente_id = patient_id AND number = '2' AND dose_day > first_day)
