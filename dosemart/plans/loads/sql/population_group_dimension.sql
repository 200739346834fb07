SELECT id, name FROM group_rows
