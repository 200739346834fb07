WITH arrivals AS (
    SELECT DISTINCT ON (paciente_id) dose_day, years, coalesce(paciente_endereco_uf, 'N/A') AS state
    FROM dated_doses WHERE years IS NOT NULL ORDER BY ALL
),
months AS (
    SELECT state, least(years // 10 * 10, 80) AS age_band, date_trunc('month', dose_day)::DATE AS month_start,
        count(*) AS new_patients
    FROM arrivals GROUP BY ALL
)
SELECT months.*,
    (sum(new_patients) OVER (PARTITION BY state, age_band ORDER BY month_start))::BIGINT AS patients_to_date,
    populacao AS population, if(populacao > 0, patients_to_date / populacao, NULL) AS coverage
FROM months LEFT JOIN age_population ON uf = state AND idade_inicial = age_band
