WITH candidates AS (
    SELECT facts AS fact, notified_at, beds, occupied, recency
    FROM facts
    LEFT JOIN dose_days USING (jab_date)
    LEFT JOIN care_reports ON cnes = health_institution_id AND notified_at < dose_day
    WHERE health_institution_id IN (SELECT cnes FROM care_reports)
)
SELECT fact.*, notified_at, beds, occupied FROM (SELECT DISTINCT ON (fact) * FROM candidates ORDER BY recency DESC)
