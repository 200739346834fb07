WITH totals AS (
    SELECT bit_count(grouping(state, city, id)) AS height, state, city, id AS institution_id,
        count(*) AS doses, count(DISTINCT nullif(patient_id, 'null')) AS patients
    FROM facts JOIN current_institutions ON health_institution_id = id
    GROUP BY ROLLUP (state, city, id) HAVING count(*) > 0
)
SELECT ['institution', 'city', 'state', 'country'][child.height + 1] AS level, child.* EXCLUDE (height),
    child.doses / parent.doses AS share_of_parent
FROM totals child LEFT JOIN totals parent
    ON parent.height = child.height + 1
    AND parent.state IS NOT DISTINCT FROM if(child.height < 2, child.state, NULL)
    AND parent.city IS NOT DISTINCT FROM if(child.height < 1, child.city, NULL)
