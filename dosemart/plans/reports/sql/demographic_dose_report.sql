WITH doses AS (
    SELECT patient_id, gender, age_band, coalesce(regexp_extract(vaccines_dose, '\d'), '') AS number
    FROM facts JOIN banded_patients ON patient_id = id
)
SELECT ['detail', 'gender', 'age', 'all'][grouping(gender, age_band) + 1] AS level, gender, age_band,
    count(*) FILTER (number = '1') AS first_doses, count(*) FILTER (number = '2') AS second_doses,
    count(*) FILTER (number NOT IN ('1', '2')) AS other_doses, count(DISTINCT patient_id) AS patients
FROM doses GROUP BY CUBE (gender, age_band) HAVING count(*) > 0
