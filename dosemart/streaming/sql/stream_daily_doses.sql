SELECT state, dose_day, count(*) AS documents, count(*) FILTER (timely IS NOT TRUE) AS late_documents
FROM (
    SELECT estabelecimento_uf AS state, dose_day, document_id, bool_or(import_day <= dose_day + 7) AS timely
    FROM parsed WHERE dose_day IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
