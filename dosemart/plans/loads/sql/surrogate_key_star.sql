WITH with_small_keys AS (
    SELECT *,
        dense_rank() OVER (
            ORDER BY estabelecimento_valor NULLS FIRST, estalecimento_nofantasia, estabelecimento_razaosocial NULLS FIRST,
                estabelecimento_uf NULLS FIRST, estabelecimento_municipio_nome NULLS FIRST) AS health_institution_key,
        dense_rank() OVER (ORDER BY vacina_categoria_codigo, vacina_categoria_nome) AS category_key,
        dense_rank() OVER (
            ORDER BY vacina_grupoatendimento_codigo NULLS FIRST, vacina_grupoatendimento_nome) AS population_group_key,
        dense_rank() OVER (
            ORDER BY vacina_codigo NULLS FIRST, vacina_nome NULLS FIRST, vacina_fabricante_nome NULLS FIRST) AS vaccines_key
    FROM staged
)
SELECT DISTINCT
    dense_rank() OVER (
        ORDER BY paciente_id, paciente_idade NULLS FIRST, paciente_datanascimento NULLS FIRST, paciente_enumsexobiologico,
            paciente_endereco_nmpais, paciente_endereco_uf, paciente_endereco_nmmunicipio) AS patient_key,
    health_institution_key, category_key, population_group_key, vaccines_key,
    vacina_descricao_dose AS vaccines_dose, vacina_dataaplicacao AS jab_date
FROM with_small_keys WHERE paciente_id IS NOT NULL
