SELECT id, name FROM category_rows
