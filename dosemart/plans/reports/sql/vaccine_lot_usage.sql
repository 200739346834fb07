WITH standing AS (
    SELECT DISTINCT ON (document_id) data_importacao, vacina_codigo AS vaccines_id,
        nullif(upper(trim(vacina_lote, ' ')), '') AS lot, estabelecimento_valor, estabelecimento_uf, dose_day
    FROM parsed ORDER BY ALL DESC NULLS LAST
)
SELECT vaccines_id, lot, count(*) AS documents, count(DISTINCT estabelecimento_valor) AS institutions,
    count(DISTINCT estabelecimento_uf) AS states, min(dose_day) AS first_day, max(dose_day) AS last_day
FROM standing GROUP BY ALL
