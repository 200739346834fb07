SELECT ['detail', 'institution', 'vaccine', 'all'][grouping(h.name, v.name) + 1] AS level,
    if(grouping(h.name) = 0, h.name, '# Total Institution') AS institution,
    if(grouping(v.name) = 0, v.name, '# Total Vaccines') AS vaccine, count(*) AS total
FROM facts JOIN current_institutions h ON health_institution_id = h.id JOIN current_vaccines v ON vaccines_id = v.id
GROUP BY CUBE (h.name, v.name) HAVING total > 0
