SELECT * EXCLUDE (hit_id) FROM bed_hits
