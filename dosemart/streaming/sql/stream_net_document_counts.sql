WITH standing AS (
    SELECT DISTINCT ON (hit_id) data_importacao, status IS NOT DISTINCT FROM 'cancelado' AS is_withdrawn,
        estabelecimento_uf AS state, vacina_codigo AS vaccines_id, vacina_descricao_dose AS vaccines_dose
    FROM vaccination_hits WHERE has_source AND hit_id IS NOT NULL ORDER BY ALL DESC NULLS LAST
)
SELECT state, vaccines_id, vaccines_dose,
    count(*) FILTER (NOT is_withdrawn) AS active, count(*) FILTER (is_withdrawn) AS withdrawn
FROM standing GROUP BY ALL
