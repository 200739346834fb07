WITH days AS (
    SELECT *,
        coalesce(birth_day, try_strptime(paciente_datanascimento, ['%d/%m/%Y', '%Y-%m-%d'])::DATE) AS born,
        coalesce(dose_day, try_strptime(vacina_dataaplicacao, ['%d/%m/%Y', '%Y-%m-%d'])::DATE) AS dosed,
        year(dosed) - year(born) - (strftime(dosed, '%m%d') < strftime(born, '%m%d'))::INT AS computed,
        coalesce(
            nullif(regexp_extract(paciente_idade, '^ *(\d{1,3})(\.0+| anos?)? *$', 1), '')::INT,
            CASE WHEN computed BETWEEN 0 AND 115 THEN computed END) AS age
    FROM staged
),
repaired AS (
    SELECT days AS was, * EXCLUDE (paciente_endereco_cep, vacina_lote) REPLACE (
        coalesce(age::TEXT, paciente_idade) AS paciente_idade,
        coalesce(born::TEXT, paciente_datanascimento) AS paciente_datanascimento,
        coalesce(dosed || 'T00:00:00.000Z', vacina_dataaplicacao) AS vacina_dataaplicacao,
        CASE kind WHEN 'first' THEN '1ª Dose' WHEN 'second' THEN '2ª Dose' WHEN 'booster' THEN 'Reforço'
            WHEN 'single' THEN 'Única' ELSE vacina_descricao_dose END AS vacina_descricao_dose,
        if(regexp_full_match(estabelecimento_valor, '\d{1,7}|\d{1,6}-\d'),
            lpad(replace(estabelecimento_valor, '-', ''), 7, '0'), estabelecimento_valor) AS estabelecimento_valor,
        if(regexp_full_match(vacina_grupoatendimento_codigo, '\d{1,6}|\d{1,5}-\d'),
            lpad(replace(vacina_grupoatendimento_codigo, '-', ''), 6, '0'),
            vacina_grupoatendimento_codigo) AS vacina_grupoatendimento_codigo,
        upper(trim(paciente_endereco_uf, ' ')) AS paciente_endereco_uf,
        upper(trim(estabelecimento_uf, ' ')) AS estabelecimento_uf)
    FROM days
)
SELECT document_id,
    list_sort(list_filter(
        json_keys(to_json(was)),
        lambda name: (to_json(repaired) ->> name) IS NOT NULL
            AND (to_json(repaired) ->> name) IS DISTINCT FROM (to_json(was) ->> name)
    )) AS repaired_columns,
    COLUMNS('^(paciente|esta|vacina)')
FROM repaired
