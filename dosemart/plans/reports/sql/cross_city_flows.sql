SELECT f.*, coalesce(back.patients, 0) AS reverse_patients, f.patients / residents AS home_share
FROM flows f
JOIN (SELECT home_state, home_city, count(DISTINCT patient) AS residents FROM trips GROUP BY ALL)
    USING (home_state, home_city)
LEFT JOIN flows back
    ON back.home_state = f.site_state AND back.home_city = f.site_city
    AND back.site_state = f.home_state AND back.site_city = f.home_city
WHERE f.home_state <> f.site_state OR f.home_city <> f.site_city
