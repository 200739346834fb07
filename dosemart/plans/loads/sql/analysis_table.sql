SELECT f.*, p.age, p.gender, p.state AS patient_state, p.city AS patient_city,
    h.name AS institution_name, h.organization, h.state AS institution_state, h.city AS institution_city,
    c.name AS category_name, g.name AS group_name, v.name AS vaccine_name, v.supplier
FROM facts f
LEFT JOIN current_patients p ON patient_id = p.id
LEFT JOIN current_institutions h ON health_institution_id = h.id
LEFT JOIN current_categories c ON category_id = c.id
LEFT JOIN current_groups g ON population_group_id = g.id
LEFT JOIN current_vaccines v ON vaccines_id = v.id
