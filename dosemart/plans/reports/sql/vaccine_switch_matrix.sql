SELECT first_vaccine, second_vaccine, count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY first_vaccine) AS share
FROM courses WHERE second_day IS NOT NULL GROUP BY first_vaccine, second_vaccine
