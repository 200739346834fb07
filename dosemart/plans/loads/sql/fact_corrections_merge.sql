WITH wanted AS (
    SELECT paciente_id, estabelecimento_valor, coalesce(vacina_categoria_codigo, '0'), vacina_grupoatendimento_codigo,
        vacina_codigo, vacina_descricao_dose, vacina_dataaplicacao
    FROM winning_versions WHERE NOT withdrawn AND paciente_id IS NOT NULL
)
SELECT *, 'delete' AS action FROM (FROM facts EXCEPT FROM wanted)
UNION ALL
SELECT *, 'insert' FROM (FROM wanted EXCEPT FROM facts)
