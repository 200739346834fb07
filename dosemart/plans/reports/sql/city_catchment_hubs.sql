WITH RECURSIVE places AS (
    SELECT state, city, count(DISTINCT patient) AS size
    FROM (
        SELECT site_state AS state, site_city AS city, patient FROM trips
        UNION ALL SELECT home_state, home_city, NULL FROM trips)
    GROUP BY ALL
),
steps AS (
    SELECT DISTINCT ON (home.state, home.city) home.state, home.city, site_state, site_city
    FROM flows
    JOIN places home ON home.state = home_state AND home.city = home_city
    JOIN places site ON site.state = site_state AND site.city = site_city
    WHERE site.size > home.size
    ORDER BY patients DESC, site_state, site_city
),
regions AS (
    SELECT state, city, NULL::TEXT AS next_state, NULL::TEXT AS next_city, state AS hub_state, city AS hub_city, 0 AS hops
    FROM places ANTI JOIN steps USING (state, city)
    UNION ALL
    SELECT steps.*, hub_state, hub_city, hops + 1
    FROM steps JOIN regions ON regions.state = site_state AND regions.city = site_city
)
SELECT * FROM regions
