WITH records AS (
    SELECT origin, file_name, paciente_id AS patient, to_json([*COLUMNS('^(paciente|esta|vacina)')])::TEXT AS record
    FROM (SELECT * EXCLUDE (paciente_endereco_cep, vacina_lote) FROM all_staged)
),
classified AS (
    SELECT file_name,
        CASE WHEN record IN (SELECT record FROM records WHERE origin = 'extract') THEN 'found'
             WHEN patient IN (SELECT id FROM current_patients) THEN 'known' ELSE 'unknown' END AS class
    FROM records WHERE origin = 'files'
)
SELECT file_name, count(*) AS staged_rows, count(*) FILTER (class = 'found') AS found_rows,
    count(*) FILTER (class = 'known') AS known_patient_rows, count(*) FILTER (class = 'unknown') AS unknown_rows
FROM classified GROUP BY ALL
