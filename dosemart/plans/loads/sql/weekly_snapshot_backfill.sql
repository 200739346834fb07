WITH runs AS (
    SELECT run_day, lead(run_day) OVER (ORDER BY run_day) AS next_run
    FROM (
        SELECT DISTINCT arrival + (8 - isodow(arrival))::INT AS run_day
        FROM (SELECT import_day AS arrival FROM parsed UNION SELECT fetched_at::DATE FROM vaccination_pages)
        WHERE arrival IS NOT NULL
    )
),
snapshots AS (
    SELECT DISTINCT ON (run_day, document_id) data_importacao, status IS NOT DISTINCT FROM 'cancelado' AS withdrawn,
        origin, paciente_id, estabelecimento_valor, vacina_categoria_codigo, vacina_grupoatendimento_codigo,
        vacina_codigo, vacina_descricao_dose, vacina_dataaplicacao, document_id, run_day, next_run
    FROM (
        SELECT 'extract' AS origin, import_day AS arrival, * FROM parsed
        UNION ALL BY NAME
        SELECT 'feed' AS origin, hit_id AS document_id, fetched_at::DATE AS arrival, vaccination_hits.*
        FROM vaccination_hits JOIN vaccination_pages USING (page_id) WHERE has_source AND hit_id IS NOT NULL
    ) JOIN runs ON arrival IS NULL OR arrival < run_day
    ORDER BY ALL DESC NULLS LAST
),
members AS (
    SELECT run_day, next_run, document_id, vacina_codigo AS vaccines_id,
        CASE WHEN regexp_matches(vacina_dataaplicacao, '^\d{4}-\d\d-\d\d') AND vacina_dataaplicacao >= '0001'
                  AND try_cast(vacina_dataaplicacao[:10] AS DATE) IS NOT NULL
             THEN vacina_dataaplicacao[:7] ELSE 'unknown' END AS dose_month
    FROM snapshots WHERE NOT withdrawn
)
SELECT run_day, vaccines_id, dose_month, count(*) FILTER (is_in) AS documents,
    count(*) FILTER (NOT was_in) AS entered, count(*) FILTER (NOT is_in) AS departed
FROM (
    SELECT day AS run_day, vaccines_id, dose_month, document_id, bool_or(is_now) AS is_in, bool_or(NOT is_now) AS was_in
    FROM (SELECT *, unnest([run_day, next_run]) AS day, unnest([true, false]) AS is_now FROM members)
    WHERE day IS NOT NULL GROUP BY day, vaccines_id, dose_month, document_id
)
GROUP BY ALL
