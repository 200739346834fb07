SELECT * FROM institution_versions
