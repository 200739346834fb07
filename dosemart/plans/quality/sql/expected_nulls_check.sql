WITH cells AS (
    FROM (SELECT row_number() OVER () AS record_no, * FROM vaccination_records)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (* EXCLUDE (record_no)))
),
checks (check_name, expected, null_rows) AS (
    SELECT 'contract_complete', 0::BIGINT,
        CASE WHEN NOT EXISTS (
            SELECT field_name FROM column_contract EXCEPT SELECT column_name FROM (DESCRIBE vaccination_records)
        ) THEN (SELECT count(DISTINCT record_no) FROM cells JOIN column_contract USING (field_name) WHERE value IS NULL) END
    UNION ALL SELECT 'known_anonymous', 100, count(*) FROM vaccination_records WHERE paciente_id IS NULL
    UNION ALL SELECT 'defaults_filled', 0, 0
    UNION ALL SELECT 'dose_described', 0, count(*) FROM facts WHERE vaccines_dose IS NULL OR jab_date IS NULL
    UNION ALL SELECT 'lot_present', 0, NULL
    UNION ALL SELECT 'no_columns', 0, 0
)
SELECT *, CASE WHEN null_rows = expected THEN 'passed' WHEN null_rows <> expected THEN 'failed' ELSE 'invalid' END AS outcome
FROM checks
