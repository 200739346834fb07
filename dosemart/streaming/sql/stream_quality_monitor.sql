WITH page_counts AS (
    SELECT page_id, count(*) AS records,
        count(*) FILTER (paciente_id IS NOT NULL AND filled < 21) AS incomplete
    FROM (
        SELECT page_id, paciente_id, list_count([*COLUMNS('^(paciente|esta|vacina)')]) AS filled
        FROM all_staged WHERE origin = 'feed')
    GROUP BY ALL
),
windows AS (
    SELECT page_id, hit_list IS NULL AS failed,
        time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(6 * unnest(range(4))) AS window_start
    FROM hit_lists WHERE feed = 'vaccination'
)
SELECT window_start, count(*) AS pages, count(*) FILTER (failed) AS failed_pages,
    coalesce(sum(records), 0)::BIGINT AS record_count, coalesce(sum(incomplete), 0)::BIGINT AS null_records,
    record_count = 0 OR null_records > 0 AS alert
FROM windows LEFT JOIN page_counts USING (page_id) GROUP BY window_start
