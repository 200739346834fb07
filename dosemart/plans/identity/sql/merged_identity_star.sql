WITH RECURSIVE sites AS (
    SELECT DISTINCT estabelecimento_valor AS id, estalecimento_nofantasia AS name,
        estabelecimento_razaosocial AS organization, estabelecimento_uf AS state, estabelecimento_municipio_nome AS city
    FROM vaccination_records WHERE estabelecimento_valor IS NOT NULL
),
links AS (
    SELECT 'site' AS kind, a.id, b.id AS other FROM sites a JOIN sites b USING (name, organization, state, city)
    UNION SELECT 'site', a.id, b.id FROM sites a JOIN sites b ON ltrim(a.id, '0') = ltrim(b.id, '0')
    UNION SELECT 'person', a.paciente_id, b.paciente_id
    FROM vaccination_records a JOIN vaccination_records b USING (document_id)
    WHERE a.paciente_id <> 'null' AND b.paciente_id <> 'null'
),
reach AS (
    FROM links
    UNION SELECT reach.kind, reach.id, links.other FROM reach JOIN links ON reach.kind = links.kind AND reach.other = links.id
),
maps AS (SELECT kind, id, min(other) AS merged FROM reach GROUP BY ALL),
renamed AS (
    SELECT staged.*, coalesce(p.merged, paciente_id) AS patient_id,
        coalesce(s.merged, estabelecimento_valor) AS health_institution_id
    FROM staged
    LEFT JOIN (FROM maps WHERE kind = 'person') p ON p.id = paciente_id
    LEFT JOIN (FROM maps WHERE kind = 'site') s ON s.id = estabelecimento_valor
),
people AS (
    SELECT DISTINCT ON (patient_id) data_importacao, paciente_idade, paciente_datanascimento AS birthdate, patient_id
    FROM renamed WHERE patient_id <> 'null' ORDER BY ALL DESC NULLS LAST
),
places AS (
    SELECT DISTINCT ON (health_institution_id) data_importacao, estalecimento_nofantasia AS institution_name,
        health_institution_id
    FROM renamed ORDER BY ALL DESC NULLS LAST
)
SELECT patient_id, health_institution_id, vacina_categoria_codigo AS category_id,
    vacina_grupoatendimento_codigo AS population_group_id, vacina_codigo AS vaccines_id,
    vacina_descricao_dose AS vaccines_dose, vacina_dataaplicacao AS jab_date, birthdate, institution_name,
    count(DISTINCT [paciente_id, estabelecimento_valor]) AS source_facts
FROM renamed LEFT JOIN people USING (patient_id) LEFT JOIN places USING (health_institution_id)
WHERE patient_id IS NOT NULL GROUP BY ALL
