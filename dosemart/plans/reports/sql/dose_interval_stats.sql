SELECT first_vaccine AS vaccines_id, count(*) AS patients, min(wait) AS min_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days,
    max(wait) AS max_days, avg(wait) AS mean_days
FROM (SELECT first_vaccine, (second_day - first_day)::INT AS wait FROM courses WHERE second_day IS NOT NULL)
GROUP BY first_vaccine
