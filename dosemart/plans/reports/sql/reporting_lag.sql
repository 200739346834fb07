WITH lags AS (
    SELECT estabelecimento_uf AS state, sistema_origem AS source_system, document_id, min(import_day - dose_day)::INT AS lag
    FROM parsed WHERE import_day IS NOT NULL AND dose_day IS NOT NULL GROUP BY ALL
)
SELECT state, source_system, count(*) AS documents, count(*) FILTER (lag > 30) AS over_30_days,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_days,
    list(lag ORDER BY lag)[(19 * count(*) + 19) // 20] AS p95_days, avg(lag) AS mean_days
FROM lags GROUP BY state, source_system
