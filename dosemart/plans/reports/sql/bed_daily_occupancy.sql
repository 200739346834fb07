WITH standing AS (
    SELECT DISTINCT ON (cnes, report_day) *
    FROM (SELECT *, notified_at::DATE + unnest(range(7))::INT AS report_day FROM care_reports)
    ORDER BY recency DESC
)
SELECT state, report_day, count(*) AS hospitals, sum(beds)::BIGINT AS beds, sum(occupied)::BIGINT AS occupied,
    sum(occupied) / nullif(sum(beds), 0) AS occupancy
FROM standing GROUP BY ALL
