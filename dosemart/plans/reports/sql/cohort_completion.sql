SELECT date_trunc('week', first_day)::DATE AS cohort_week, count(*) AS patients,
    count(*) FILTER (second_day <= first_day + 30) AS within_30,
    count(*) FILTER (second_day <= first_day + 60) AS within_60,
    count(*) FILTER (second_day <= first_day + 120) AS within_120,
    count(second_day) AS completed, count(second_day) / count(*) AS completion_rate
FROM courses GROUP BY ALL
