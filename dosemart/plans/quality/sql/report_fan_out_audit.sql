WITH weighted AS (
    SELECT vaccines_id,
        (SELECT count(*) FROM vaccine_rows WHERE id = vaccines_id) AS v,
        (SELECT count(*) FROM institution_rows WHERE id = health_institution_id) AS h
    FROM facts
)
SELECT vaccines_id, count(*) AS fact_count, v AS vaccine_rows, sum(v)::BIGINT AS supplier_report_count,
    sum(v * h)::BIGINT AS institution_report_count, sum(v * h) / count(*) AS inflation
FROM weighted GROUP BY ALL
