SELECT facts.*, version AS institution_version, name AS institution_name, organization,
    state AS institution_state, city AS institution_city
FROM facts
LEFT JOIN dose_days USING (jab_date)
LEFT JOIN institution_versions
    ON id = health_institution_id AND dose_day >= valid_from AND (dose_day < valid_to OR valid_to IS NULL)
