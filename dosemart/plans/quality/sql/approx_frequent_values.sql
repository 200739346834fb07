SELECT column_name, value, count(*) AS count_estimate,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_total
FROM vaccination_records
UNPIVOT (value FOR column_name IN (paciente_id, estabelecimento_valor, paciente_endereco_nmmunicipio, vacina_lote))
GROUP BY column_name, value QUALIFY count_estimate * 1000 >= column_total
