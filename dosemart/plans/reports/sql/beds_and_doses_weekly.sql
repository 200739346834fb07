WITH doses AS (
    SELECT estabelecimento_uf AS state, date_trunc('week', dose_day)::DATE AS week_start,
        count(DISTINCT document_id) AS documents
    FROM parsed WHERE dose_day IS NOT NULL GROUP BY ALL
),
beds AS (
    SELECT state, week_start, count(*) AS hospitals, sum(occupied) / nullif(sum(beds), 0) AS occupancy
    FROM (
        SELECT DISTINCT ON (cnes, week_start) *, date_trunc('week', notified_at)::DATE AS week_start
        FROM care_reports ORDER BY recency DESC)
    GROUP BY ALL
)
SELECT state, week_start, coalesce(documents, 0) AS documents, coalesce(hospitals, 0) AS hospitals, occupancy
FROM doses FULL JOIN beds USING (state, week_start) WHERE state IS NOT NULL
