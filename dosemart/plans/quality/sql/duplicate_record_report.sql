SELECT paciente_id AS patient_id, estabelecimento_valor AS health_institution_id,
    coalesce(vacina_categoria_codigo, '0') AS category_id, vacina_grupoatendimento_codigo AS population_group_id,
    vacina_codigo AS vaccines_id, vacina_descricao_dose AS vaccines_dose, vacina_dataaplicacao AS jab_date,
    count(*) AS record_count, count(DISTINCT record) AS distinct_rows, count(DISTINCT document_id) AS documents
FROM vaccination_records AS record WHERE paciente_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
