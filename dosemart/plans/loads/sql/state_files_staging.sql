SELECT file_name, COLUMNS('^(paciente|esta|vacina)')
FROM (SELECT * EXCLUDE (paciente_endereco_cep, vacina_lote) FROM all_staged WHERE origin = 'files')
