SELECT id, age, birthdate, gender, country, state, city FROM patient_rows
