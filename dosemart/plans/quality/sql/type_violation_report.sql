WITH declared (table_name, column_name, declared_type) AS (
    VALUES ('vaccines', 'id', 'int'), ('health_institution', 'id', 'int'), ('category', 'id', 'int'),
        ('patient', 'age', 'int'), ('patient', 'birthdate', 'date'),
        ('immunization', 'health_institution_id', 'int'), ('immunization', 'category_id', 'int'),
        ('immunization', 'vaccines_id', 'int'), ('immunization', 'jab_date', 'date')
),
checked AS (
    SELECT declared.*, cells[column_name] AS value,
        CASE declared_type WHEN 'int' THEN regexp_full_match(value, '-?\d{1,9}')
            ELSE regexp_matches(value, '^\d{4}-\d\d-\d\d') AND value >= '0001' AND try_cast(value[:10] AS DATE) IS NOT NULL
        END AS fits
    FROM declared LEFT JOIN (FROM star_rows WHERE origin = 'extract') USING (table_name)
)
SELECT table_name, column_name, declared_type, count(value) AS checked_rows, count(value) FILTER (NOT fits) AS bad_rows,
    count(DISTINCT value) FILTER (NOT fits) AS bad_values, min(value) FILTER (NOT fits) AS smallest_bad
FROM checked GROUP BY ALL
