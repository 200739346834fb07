SELECT DISTINCT ON (cnes) cnes, state, notified_at, beds, occupied, beds > 0 AND occupied >= beds AS is_full
FROM care_reports ORDER BY recency DESC
