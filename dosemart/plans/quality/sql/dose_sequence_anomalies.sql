WITH patients AS (
    SELECT paciente_id AS patient_id, count(DISTINCT dose_day) AS dose_days,
        list(DISTINCT dose_day) FILTER (number = '1') AS firsts, list(DISTINCT dose_day) FILTER (number = '2') AS seconds
    FROM dated_doses GROUP BY ALL
),
verdicts AS (
    SELECT patient_id, dose_days,
        seconds IS NOT NULL AND firsts IS NULL AS second_without_first,
        list_min(seconds) <= list_min(firsts) AS second_not_after_first,
        len(firsts) > 1 AS first_repeated,
        len(seconds) > 1 AS second_repeated,
        patient_id IN (
            SELECT paciente_id FROM dated_doses
            GROUP BY paciente_id, dose_day HAVING count(DISTINCT estabelecimento_valor) > 1) AS two_sites_one_day
    FROM patients
)
SELECT patient_id, anomaly, dose_days
FROM verdicts UNPIVOT (applies FOR anomaly IN (COLUMNS(* EXCLUDE (patient_id, dose_days)))) WHERE applies
