WITH newest AS (
    SELECT DISTINCT ON (id) * EXCLUDE (origin) FROM patient_versions WHERE id <> 'null' ORDER BY ALL DESC NULLS LAST
)
SELECT n.* EXCLUDE (imported),
    CASE WHEN o.id IS NULL THEN 'inserted'
         WHEN [n.age, n.birthdate, n.gender, n.country, n.state, n.city]
              IS DISTINCT FROM [o.age, o.birthdate, o.gender, o.country, o.state, o.city] THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM newest n LEFT JOIN current_patients o ON n.id = o.id
