SELECT * EXCLUDE (has_source) FROM vaccination_hits
