WITH by_gender AS (
    SELECT *, if(count(*) OVER (PARTITION BY state, city, age_band, gender) >= 5, 4, 0) AS d4 FROM banded_patients
),
by_age AS (
    SELECT *, greatest(d4, if(count(*) OVER (PARTITION BY d4, state, city, age_band) >= 5, 3, 0)) AS d3 FROM by_gender
),
by_city AS (SELECT *, greatest(d3, if(count(*) OVER (PARTITION BY d3, state, city) >= 5, 2, 0)) AS d2 FROM by_age),
by_state AS (SELECT *, greatest(d2, if(count(*) OVER (PARTITION BY d2, state) >= 5, 1, 0)) AS depth FROM by_city)
SELECT ['rest', 'state', 'city', 'age_band', 'gender'][depth + 1] AS level,
    if(depth >= 1, state, NULL) AS state, if(depth >= 2, city, NULL) AS city,
    if(depth >= 3, age_band, NULL) AS age_band, if(depth >= 4, gender, NULL) AS gender, count(*) AS patients
FROM by_state GROUP BY 1, 2, 3, 4, 5
