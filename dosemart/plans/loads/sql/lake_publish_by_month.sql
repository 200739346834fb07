WITH stored AS (
    SELECT jab_date, false AS added FROM facts
    UNION ALL
    SELECT jab_date, true FROM (FROM feed_facts EXCEPT FROM facts)
)
SELECT
    CASE WHEN regexp_matches(jab_date, '^\d{4}-\d\d-\d\d') AND jab_date >= '0001'
              AND try_cast(jab_date[:10] AS DATE) IS NOT NULL
         THEN jab_date[:7] ELSE 'unknown' END AS jab_month,
    count(*) FILTER (NOT added) AS rows_before, count(*) AS rows_after, bool_or(added) AS refreshed
FROM stored GROUP BY 1
