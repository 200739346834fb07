WITH versions AS (
    SELECT data_importacao, paciente_id, paciente_idade, paciente_datanascimento, paciente_enumsexobiologico,
        paciente_endereco_nmpais, paciente_endereco_uf, paciente_endereco_nmmunicipio, estabelecimento_valor,
        estabelecimento_razaosocial, estalecimento_nofantasia, estabelecimento_uf, estabelecimento_municipio_nome,
        vacina_categoria_codigo, vacina_categoria_nome, vacina_grupoatendimento_codigo, vacina_grupoatendimento_nome,
        vacina_fabricante_nome, vacina_codigo, vacina_nome, vacina_dataaplicacao, vacina_descricao_dose,
        sistema_origem, document_id
    FROM vaccination_records
),
ends AS (
    SELECT 'first' AS side, * FROM (SELECT DISTINCT ON (document_id) * FROM versions ORDER BY ALL NULLS FIRST)
    UNION ALL
    SELECT 'last', * FROM (SELECT DISTINCT ON (document_id) * FROM versions ORDER BY ALL DESC NULLS LAST)
),
cells AS (FROM ends UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(paciente|esta|vacina)'))))
SELECT earlier.sistema_origem AS source_system, column_name, count(*) AS documents,
    count(*) FILTER (earlier.value IS NULL) AS filled, count(*) FILTER (later.value IS NULL) AS cleared
FROM cells earlier JOIN cells later USING (document_id, column_name)
WHERE earlier.side = 'first' AND later.side = 'last' AND earlier.value IS DISTINCT FROM later.value
GROUP BY ALL
