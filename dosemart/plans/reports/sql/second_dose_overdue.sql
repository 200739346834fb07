SELECT patient_id, first_vaccine AS vaccines_id, first_day, first_day + 90 AS due_day,
    (DATE '2021-12-01' - due_day)::INT AS days_overdue
FROM courses WHERE due_day < DATE '2021-12-01' AND (second_day IS NULL OR second_day > DATE '2021-12-01')
