SELECT * FROM facts WHERE COLUMNS(*) IS NOT NULL
