WITH RECURSIVE links AS (
    SELECT DISTINCT a.paciente_id AS id, b.paciente_id AS other
    FROM vaccination_records a JOIN vaccination_records b USING (document_id)
    WHERE a.paciente_id <> b.paciente_id AND 'null' NOT IN (a.paciente_id, b.paciente_id)
),
reach AS (FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id)
SELECT id AS patient_id, min(other) AS person_id, count(*) AS id_count FROM reach GROUP BY ALL
