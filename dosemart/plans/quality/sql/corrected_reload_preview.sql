WITH winners AS (
    SELECT DISTINCT ON (coalesce(document_id, hit_id)) *
    FROM (
        SELECT 'extract' AS origin, * FROM vaccination_records
        UNION ALL BY NAME SELECT 'feed' AS origin, * FROM vaccination_hits WHERE has_source AND hit_id IS NOT NULL
    )
    ORDER BY data_importacao DESC NULLS LAST, status IS NOT DISTINCT FROM 'cancelado' DESC, origin DESC,
        [coalesce('+' || value, '') FOR value IN [
            paciente_id, estabelecimento_valor, vacina_categoria_codigo, vacina_grupoatendimento_codigo, vacina_codigo,
            vacina_descricao_dose, vacina_dataaplicacao, paciente_idade, paciente_datanascimento,
            paciente_enumsexobiologico, paciente_endereco_nmpais, paciente_endereco_uf, paciente_endereco_nmmunicipio,
            estabelecimento_razaosocial, estalecimento_nofantasia, estabelecimento_uf, estabelecimento_municipio_nome,
            vacina_categoria_nome, vacina_grupoatendimento_nome, vacina_fabricante_nome, vacina_nome]] DESC
),
deliveries AS (
    SELECT true AS is_old, * FROM vaccination_records
    UNION ALL BY NAME SELECT false AS is_old, * FROM winners WHERE status IS DISTINCT FROM 'cancelado'
),
table_rows AS (
    SELECT table_name, cells, bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
    FROM (
        SELECT is_old,
            [vacina_codigo, vacina_nome, vacina_fabricante_nome] AS vaccines,
            [estabelecimento_valor, coalesce(estalecimento_nofantasia, 'N/A'), estabelecimento_razaosocial,
                estabelecimento_uf, estabelecimento_municipio_nome] AS health_institution,
            [coalesce(vacina_categoria_codigo, '0'), coalesce(vacina_categoria_nome, 'N/A')] AS category,
            [vacina_grupoatendimento_codigo, coalesce(vacina_grupoatendimento_nome, 'N/A')] AS population_group,
            CASE WHEN paciente_id IS NOT NULL THEN [paciente_id, paciente_idade, paciente_datanascimento,
                coalesce(paciente_enumsexobiologico, 'N/A'), coalesce(paciente_endereco_nmpais, 'N/A'),
                coalesce(paciente_endereco_uf, 'N/A'), coalesce(paciente_endereco_nmmunicipio, 'N/A')] END AS patient,
            CASE WHEN paciente_id IS NOT NULL THEN [paciente_id, estabelecimento_valor,
                coalesce(vacina_categoria_codigo, '0'), vacina_grupoatendimento_codigo, vacina_codigo,
                vacina_descricao_dose, vacina_dataaplicacao] END AS immunization
        FROM deliveries
    ) UNPIVOT (cells FOR table_name IN (COLUMNS(* EXCLUDE is_old)))
    GROUP BY ALL
)
SELECT table_name, count(*) FILTER (in_old AND in_new) AS rows_kept,
    count(*) FILTER (NOT in_old) AS rows_added, count(*) FILTER (NOT in_new) AS rows_removed
FROM star_tables LEFT JOIN table_rows USING (table_name) GROUP BY ALL
