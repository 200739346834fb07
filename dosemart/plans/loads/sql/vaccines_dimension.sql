SELECT id, name, supplier FROM vaccine_rows
