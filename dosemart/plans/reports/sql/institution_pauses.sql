WITH active AS (
    SELECT DISTINCT estabelecimento_valor AS institution_id, dose_day,
        dose_day - (dense_rank() OVER (PARTITION BY estabelecimento_valor ORDER BY dose_day))::INT AS streak
    FROM parsed WHERE estabelecimento_valor IS NOT NULL AND dose_day IS NOT NULL
)
SELECT institution_id, max(dose_day) + 1 AS pause_start,
    lead(min(dose_day)) OVER (PARTITION BY institution_id ORDER BY streak) - 1 AS pause_end,
    (pause_end - pause_start + 1)::INT AS idle_days, count(*)::INT AS streak_before
FROM active GROUP BY institution_id, streak QUALIFY idle_days >= 7
