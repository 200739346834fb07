SELECT nullif(h.state, '') AS state, count(*) AS row_count,
    count(DISTINCT nullif(health_institution_id, '')) AS institutions,
    sum(length(concat(
        patient_id, health_institution_id, category_id, population_group_id, vaccines_id, vaccines_dose, jab_date,
        p.age, p.gender, p.state, p.city, h.name, h.organization, h.state, h.city, c.name, g.name, v.name, v.supplier
    )))::BIGINT AS characters
FROM facts
LEFT JOIN current_patients p ON patient_id = p.id
LEFT JOIN current_institutions h ON health_institution_id = h.id
LEFT JOIN current_categories c ON category_id = c.id
LEFT JOIN current_groups g ON population_group_id = g.id
LEFT JOIN current_vaccines v ON vaccines_id = v.id
GROUP BY 1
