WITH bands AS (
    SELECT state, age_band, count(*) AS vaccinated,
        count(*) FILTER (id IN (SELECT paciente_id FROM parsed WHERE kind IN ('second', 'single'))) AS completed,
        count(*) FILTER (id IN (SELECT paciente_id FROM parsed WHERE kind = 'booster')) AS boosted
    FROM banded_patients GROUP BY state, age_band
)
SELECT bands.*, populacao AS population,
    if(populacao > 0, completed / populacao, NULL) AS completed_rate,
    if(populacao > 0, boosted / populacao, NULL) AS boosted_rate
FROM bands LEFT JOIN age_population ON uf = state AND idade_inicial = age_band
