SELECT COLUMNS('^(paciente|esta|vacina)') FROM (SELECT * EXCLUDE (paciente_endereco_cep, vacina_lote) FROM staged)
