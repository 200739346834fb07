WITH days AS (
    SELECT state, dose_day, count(*) AS doses
    FROM facts JOIN dose_days USING (jab_date) JOIN current_institutions ON health_institution_id = id GROUP BY ALL
)
SELECT *,
    sum(doses) OVER (PARTITION BY state ORDER BY dose_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS average_7d,
    (sum(doses) OVER (PARTITION BY state ORDER BY dose_day))::BIGINT AS doses_to_date
FROM days
