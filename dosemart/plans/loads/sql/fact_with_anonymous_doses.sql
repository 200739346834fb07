SELECT *, false AS anonymous FROM facts WHERE patient_id <> 'null'
UNION
SELECT sha256('dosemart:anonymous:' || document_id)[:32], estabelecimento_valor, vacina_categoria_codigo,
    vacina_grupoatendimento_codigo, vacina_codigo, vacina_descricao_dose, vacina_dataaplicacao, true
FROM staged WHERE coalesce(paciente_id, 'null') = 'null'
