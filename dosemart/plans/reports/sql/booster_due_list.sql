WITH known AS (SELECT * FROM dated_doses WHERE dose_day <= DATE '2021-12-01'),
completed AS (
    SELECT paciente_id AS patient_id, min(dose_day) AS completed_day, min(dose_day) + 150 AS due_day
    FROM known WHERE kind IN ('second', 'single') GROUP BY ALL
)
SELECT * FROM completed
ANTI JOIN known ON paciente_id = patient_id AND kind = 'booster' AND dose_day > completed_day
WHERE due_day <= DATE '2021-12-01'
