SELECT state, (rank() OVER (PARTITION BY state ORDER BY count(*) DESC))::INT AS place, id AS institution_id, name,
    count(*) AS doses, count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM facts JOIN current_institutions ON health_institution_id = id
GROUP BY state, id, name QUALIFY place <= 10
