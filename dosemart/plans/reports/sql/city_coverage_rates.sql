WITH residents AS (
    SELECT id, id IN (SELECT paciente_id FROM parsed WHERE number = '2') AS has_second,
        list_transform([state, city], lambda name: trim(regexp_replace(upper(strip_accents(name)), ' +', ' ', 'g'), ' ')) AS place
    FROM current_patients
),
cities AS (
    SELECT *,
        list_transform([uf, municipio], lambda name: trim(regexp_replace(upper(strip_accents(name)), ' +', ' ', 'g'), ' ')) AS place
    FROM city_population
)
SELECT municipio_codigo, uf, municipio, populacao, count(id) AS vaccinated, count(*) FILTER (has_second) AS with_second,
    if(populacao > 0, vaccinated / populacao, NULL) AS vaccinated_rate,
    if(populacao > 0, with_second / populacao, NULL) AS second_rate
FROM cities LEFT JOIN residents USING (place) GROUP BY municipio_codigo, uf, municipio, populacao
