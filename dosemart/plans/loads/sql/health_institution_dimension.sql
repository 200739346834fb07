SELECT id, name, organization, state, city FROM institution_rows
