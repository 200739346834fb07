WITH
-- The extract's records with the values that can be read from their text.
parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(vacina_dataaplicacao, '^\d{4}-\d\d-\d\d') AND vacina_dataaplicacao >= '0001'
             THEN try_cast(vacina_dataaplicacao[:10] AS DATE) END AS dose_day,
        CASE WHEN regexp_matches(data_importacao, '^\d{4}-\d\d-\d\d') AND data_importacao >= '0001'
             THEN try_cast(data_importacao[:10] AS DATE) END AS import_day,
        CASE WHEN regexp_matches(paciente_datanascimento, '^\d{4}-\d\d-\d\d') AND paciente_datanascimento >= '0001'
             THEN try_cast(paciente_datanascimento[:10] AS DATE) END AS birth_day,
        CASE WHEN regexp_full_match(paciente_idade, '\d{1,3}') THEN try_cast(paciente_idade AS INT) END AS years,
        regexp_extract(vacina_descricao_dose, '\d') AS number,
        CASE WHEN vacina_descricao_dose ILIKE '%refor%' OR number >= '3' THEN 'booster'
             WHEN number = '1' THEN 'first' WHEN number = '2' THEN 'second'
             WHEN vacina_descricao_dose ILIKE '%nica%' THEN 'single' END AS kind
    FROM vaccination_records
),
dose_days AS (SELECT DISTINCT vacina_dataaplicacao AS jab_date, dose_day FROM parsed WHERE dose_day IS NOT NULL),

-- Search responses, hit by hit.
responses AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body::JSON END AS body
    FROM (SELECT 'vaccination' AS feed, * FROM vaccination_pages UNION ALL SELECT 'bed', * FROM bed_pages)
),
hit_lists AS (
    SELECT *, CASE WHEN json_type(body, '$.hits.hits') = 'ARRAY' THEN json_extract(body, '$.hits.hits[*]') END AS hit_list
    FROM responses
),
hits AS (
    SELECT feed, page_id, fetched_at, hit_no::INT AS hit_no, hit ->> '$._id' AS hit_id,
        CASE WHEN json_type(hit, '$._source') = 'OBJECT' THEN json_extract(hit, '$._source') END AS source
    FROM (
        SELECT feed, page_id, fetched_at, unnest(hit_list) AS hit, generate_subscripts(hit_list, 1) AS hit_no
        FROM hit_lists
    )
),
vaccination_hits AS (
    SELECT page_id, hit_no, hit_id, source IS NOT NULL AS has_source,
        unnest(from_json(source, '{
            "status": "TEXT", "data_importacao": "TEXT",
            "paciente_id": "TEXT", "paciente_idade": "TEXT", "paciente_datanascimento": "TEXT",
            "paciente_enumsexobiologico": "TEXT", "paciente_endereco_nmpais": "TEXT",
            "paciente_endereco_uf": "TEXT", "paciente_endereco_nmmunicipio": "TEXT",
            "estabelecimento_valor": "TEXT", "estabelecimento_razaosocial": "TEXT",
            "estalecimento_nofantasia": "TEXT", "estabelecimento_uf": "TEXT",
            "estabelecimento_municipio_nome": "TEXT", "vacina_categoria_codigo": "TEXT",
            "vacina_categoria_nome": "TEXT", "vacina_grupoatendimento_codigo": "TEXT",
            "vacina_grupoatendimento_nome": "TEXT", "vacina_fabricante_nome": "TEXT",
            "vacina_codigo": "TEXT", "vacina_nome": "TEXT",
            "vacina_dataaplicacao": "TEXT", "vacina_descricao_dose": "TEXT"}'))
    FROM hits WHERE feed = 'vaccination'
),
bed_hits AS (
    SELECT hit_id, estadoSigla AS estadosigla, municipio, cnes, nomeCnes AS nomecnes,
        dataNotificacaoOcupacao AS datanotificacaoocupacao,
        try_cast(regexp_extract(ofertaHospCli, '^-?\d{1,9}$') AS INT) AS ofertahospcli,
        try_cast(regexp_extract(ocupHospCli, '^-?\d{1,9}$') AS INT) AS ocuphospcli,
        try_cast(regexp_extract(ofertaHospUti, '^-?\d{1,9}$') AS INT) AS ofertahosputi,
        try_cast(regexp_extract(ocupHospUti, '^-?\d{1,9}$') AS INT) AS ocuphosputi,
        try_cast(regexp_extract(altas, '^-?\d{1,9}$') AS INT) AS altas,
        try_cast(regexp_extract(obitos, '^-?\d{1,9}$') AS INT) AS obitos,
        validado, observacao, alas
    FROM (
        SELECT hit_id, unnest(from_json(source, '{
            "estadoSigla": "TEXT", "municipio": "TEXT", "cnes": "TEXT", "nomeCnes": "TEXT",
            "dataNotificacaoOcupacao": "TEXT", "ofertaHospCli": "TEXT", "ocupHospCli": "TEXT",
            "ofertaHospUti": "TEXT", "ocupHospUti": "TEXT", "altas": "TEXT", "obitos": "TEXT",
            "validado": "BOOLEAN", "observacao": "TEXT", "alas": ["TEXT"]}'))
        FROM hits WHERE feed = 'bed'
    )
),
timed_bed_hits AS (
    SELECT *,
        CASE WHEN regexp_full_match(datanotificacaoocupacao, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                  AND datanotificacaoocupacao >= '0001'
             THEN try_cast(datanotificacaoocupacao[:23] AS TIMESTAMP) END AS notified_at
    FROM bed_hits
),
care_reports AS (
    SELECT cnes, estadosigla AS state, notified_at, ofertahosputi AS beds, ocuphosputi AS occupied,
        row_number() OVER (
            PARTITION BY cnes ORDER BY notified_at, ocuphosputi, ofertahosputi, estadosigla NULLS FIRST
        ) AS recency
    FROM timed_bed_hits
    WHERE cnes IS NOT NULL AND notified_at IS NOT NULL AND ofertahosputi >= 0 AND ocuphosputi >= 0
),

-- Extract files, field by field.
split_lines AS (
    SELECT file_name, line_no, line,
        list_transform(
            regexp_extract_all(';' || line, ';("(?:\\"|[^"])*"|[^;]*)', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
        ) AS fields
    FROM (
        SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
        FROM extract_lines
    )
),
headers AS (SELECT file_name, fields AS names FROM split_lines WHERE line_no = 1 AND line <> ''),
file_records AS (
    SELECT file_name, nullif(fields[list_position(names, alias(COLUMNS('^(paciente|esta|vacina)')))], '') AS '\0'
    FROM split_lines JOIN headers USING (file_name) LEFT JOIN (SELECT * FROM vaccination_hits LIMIT 0) ON false
    WHERE line_no > 1 AND trim(line, ' ') <> ''
        AND list_has_all(names, (SELECT list(field_name) FROM column_contract))
),

-- Staged rows of all three origins, and the star tables' rows among them.
all_staged AS (
    SELECT * REPLACE (
        coalesce(paciente_enumsexobiologico, 'N/A') AS paciente_enumsexobiologico,
        coalesce(paciente_endereco_nmpais, 'N/A') AS paciente_endereco_nmpais,
        coalesce(paciente_endereco_uf, 'N/A') AS paciente_endereco_uf,
        coalesce(paciente_endereco_nmmunicipio, 'N/A') AS paciente_endereco_nmmunicipio,
        coalesce(estalecimento_nofantasia, 'N/A') AS estalecimento_nofantasia,
        coalesce(vacina_categoria_codigo, '0') AS vacina_categoria_codigo,
        coalesce(vacina_categoria_nome, 'N/A') AS vacina_categoria_nome,
        coalesce(vacina_grupoatendimento_nome, 'N/A') AS vacina_grupoatendimento_nome)
    FROM (
        SELECT 'extract' AS origin, * FROM parsed
        UNION ALL BY NAME SELECT 'feed' AS origin, * FROM vaccination_hits WHERE has_source
        UNION ALL BY NAME SELECT 'files' AS origin, * FROM file_records
    )
),
staged AS (SELECT * FROM all_staged WHERE origin = 'extract'),
star_tables (place, table_name) AS (
    VALUES (1, 'vaccines'), (2, 'health_institution'), (3, 'category'), (4, 'population_group'),
        (5, 'patient'), (6, 'immunization')
),
star_rows AS (
    SELECT origin, table_name, cells, count(*) AS copies, list_count(map_values(cells)) < cardinality(cells) AS has_null
    FROM (
        SELECT origin,
            MAP {'id': vacina_codigo, 'name': vacina_nome, 'supplier': vacina_fabricante_nome} AS vaccines,
            MAP {'id': estabelecimento_valor, 'name': estalecimento_nofantasia,
                 'organization': estabelecimento_razaosocial, 'state': estabelecimento_uf,
                 'city': estabelecimento_municipio_nome} AS health_institution,
            MAP {'id': vacina_categoria_codigo, 'name': vacina_categoria_nome} AS category,
            MAP {'id': vacina_grupoatendimento_codigo, 'name': vacina_grupoatendimento_nome} AS population_group,
            CASE WHEN paciente_id IS NOT NULL THEN MAP {
                'id': paciente_id, 'age': paciente_idade, 'birthdate': paciente_datanascimento,
                'gender': paciente_enumsexobiologico, 'country': paciente_endereco_nmpais,
                'state': paciente_endereco_uf, 'city': paciente_endereco_nmmunicipio} END AS patient,
            CASE WHEN paciente_id IS NOT NULL THEN MAP {
                'patient_id': paciente_id, 'health_institution_id': estabelecimento_valor,
                'category_id': vacina_categoria_codigo, 'population_group_id': vacina_grupoatendimento_codigo,
                'vaccines_id': vacina_codigo, 'vaccines_dose': vacina_descricao_dose,
                'jab_date': vacina_dataaplicacao} END AS immunization
        FROM (SELECT * FROM all_staged UNION ALL BY NAME SELECT 'raw' AS origin, * FROM vaccination_records)
    ) UNPIVOT (cells FOR table_name IN (vaccines, health_institution, category, population_group, patient, immunization))
    GROUP BY origin, table_name, cells
),

-- What a full load of each delivery does to each table.
load_statuses AS (
    SELECT *,
        CASE WHEN place > min(place) FILTER (row_count = 0 OR null_rows > 0) OVER (PARTITION BY delivery) THEN 'skipped'
             WHEN null_rows > 0 THEN 'failed_null' WHEN row_count = 0 THEN 'failed_empty' ELSE 'published' END AS status
    FROM (
        SELECT delivery, place, star_tables.table_name,
            count(DISTINCT cells) AS row_count, count(DISTINCT cells) FILTER (has_null) AS null_rows
        FROM (
            SELECT *, unnest(['extract', 'files', 'both', 'both']) AS delivery,
                unnest(['extract', 'files', 'extract', 'feed']) AS origin
            FROM star_tables
        ) AS star_tables LEFT JOIN star_rows USING (table_name, origin)
        GROUP BY ALL
    )
),

all_facts AS (
    SELECT DISTINCT origin, paciente_id AS patient_id, estabelecimento_valor AS health_institution_id,
        vacina_categoria_codigo AS category_id, vacina_grupoatendimento_codigo AS population_group_id,
        vacina_codigo AS vaccines_id, vacina_descricao_dose AS vaccines_dose, vacina_dataaplicacao AS jab_date
    FROM all_staged WHERE paciente_id IS NOT NULL
),
facts AS (SELECT * EXCLUDE (origin) FROM all_facts WHERE origin = 'extract'),
feed_facts AS (SELECT * EXCLUDE (origin) FROM all_facts WHERE origin = 'feed'),

-- The extract's dimensions, each row with its last import, and the current row of each id.
vaccine_rows AS (
    SELECT max(data_importacao) AS imported, vacina_codigo AS id, vacina_nome AS name, vacina_fabricante_nome AS supplier
    FROM staged GROUP BY ALL
),
institution_rows AS (
    SELECT max(data_importacao) AS imported, estabelecimento_valor AS id, estalecimento_nofantasia AS name,
        estabelecimento_razaosocial AS organization, estabelecimento_uf AS state, estabelecimento_municipio_nome AS city
    FROM staged GROUP BY ALL
),
category_rows AS (
    SELECT max(data_importacao) AS imported, vacina_categoria_codigo AS id, vacina_categoria_nome AS name
    FROM staged GROUP BY ALL
),
group_rows AS (
    SELECT max(data_importacao) AS imported, vacina_grupoatendimento_codigo AS id, vacina_grupoatendimento_nome AS name
    FROM staged GROUP BY ALL
),
patient_versions AS (
    SELECT origin, max(data_importacao) AS imported, paciente_id AS id, paciente_idade AS age,
        paciente_datanascimento AS birthdate, paciente_enumsexobiologico AS gender, paciente_endereco_nmpais AS country,
        paciente_endereco_uf AS state, paciente_endereco_nmmunicipio AS city
    FROM all_staged
    WHERE paciente_id IS NOT NULL AND origin <> 'files' AND status IS DISTINCT FROM 'cancelado'
    GROUP BY ALL
),
patient_rows AS (SELECT * EXCLUDE (origin) FROM patient_versions WHERE origin = 'extract'),
current_vaccines AS (
    SELECT DISTINCT ON (id) * FROM vaccine_rows WHERE id IS NOT NULL ORDER BY ALL DESC NULLS LAST
),
current_institutions AS (
    SELECT DISTINCT ON (id) * FROM institution_rows WHERE id IS NOT NULL ORDER BY ALL DESC NULLS LAST
),
current_categories AS (SELECT DISTINCT ON (id) * FROM category_rows ORDER BY ALL DESC NULLS LAST),
current_groups AS (SELECT DISTINCT ON (id) * FROM group_rows WHERE id IS NOT NULL ORDER BY ALL DESC NULLS LAST),
current_patients AS (SELECT DISTINCT ON (id) * FROM patient_rows WHERE id <> 'null' ORDER BY ALL DESC NULLS LAST),
banded_patients AS (
    SELECT *, CASE WHEN regexp_full_match(age, '\d{1,3}') THEN least(try_cast(age AS INT) // 10 * 10, 80) END AS age_band
    FROM current_patients
),

-- Each institution's commonest description of each day, and the stretches over which it stays the same.
daily_descriptions AS (
    SELECT DISTINCT ON (id, dose_day) -count(*) AS rarity, estabelecimento_valor AS id, dose_day,
        estalecimento_nofantasia AS name, estabelecimento_razaosocial AS organization,
        estabelecimento_uf AS state, estabelecimento_municipio_nome AS city
    FROM staged WHERE estabelecimento_valor IS NOT NULL AND dose_day IS NOT NULL
    GROUP BY id, dose_day, name, organization, state, city ORDER BY ALL NULLS FIRST
),
institution_versions AS (
    SELECT id, (row_number() OVER by_day)::INT AS version, name, organization, state, city,
        dose_day AS valid_from, lead(dose_day) OVER by_day AS valid_to
    FROM (
        SELECT * FROM daily_descriptions
        QUALIFY [name, organization, state, city]
            IS DISTINCT FROM lag([name, organization, state, city]) OVER (PARTITION BY id ORDER BY dose_day)
    )
    WINDOW by_day AS (PARTITION BY id ORDER BY dose_day)
),

-- The winning version of each document, withdrawn or not.
winning_versions AS (
    SELECT DISTINCT ON (document_id) data_importacao, status IS NOT DISTINCT FROM 'cancelado' AS withdrawn, origin,
        paciente_id, estabelecimento_valor, vacina_categoria_codigo, vacina_grupoatendimento_codigo, vacina_codigo,
        vacina_descricao_dose, vacina_dataaplicacao, document_id
    FROM (
        SELECT 'extract' AS origin, * FROM vaccination_records
        UNION ALL BY NAME
        SELECT 'feed' AS origin, hit_id AS document_id, * FROM vaccination_hits WHERE has_source AND hit_id IS NOT NULL
    )
    ORDER BY ALL DESC NULLS LAST
),

-- Courses of doses, and journeys to them.
dated_doses AS (SELECT * FROM parsed WHERE paciente_id <> 'null' AND dose_day IS NOT NULL),
first_doses AS (
    SELECT DISTINCT ON (paciente_id) paciente_id AS patient_id, dose_day AS first_day, vacina_codigo AS first_vaccine
    FROM dated_doses WHERE number = '1' ORDER BY ALL NULLS LAST
),
courses AS (
    SELECT DISTINCT ON (patient_id) first_doses.*, dose_day AS second_day, vacina_codigo AS second_vaccine
    FROM first_doses LEFT JOIN dated_doses ON patient_id = paciente_id AND number = '2' AND dose_day > first_day
    ORDER BY ALL NULLS LAST
),
trips AS (
    SELECT * FROM (
        SELECT paciente_endereco_uf AS home_state, paciente_endereco_nmmunicipio AS home_city,
            estabelecimento_uf AS site_state, estabelecimento_municipio_nome AS site_city, paciente_id AS patient
        FROM vaccination_records WHERE paciente_id <> 'null'
    ) WHERE COLUMNS(*) IS NOT NULL
),
flows AS (SELECT * EXCLUDE (patient), count(DISTINCT patient) AS patients FROM trips GROUP BY ALL)
