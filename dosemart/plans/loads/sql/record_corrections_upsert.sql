SELECT document_id, COLUMNS('^(paciente|esta|vacina)'), data_importacao, origin
FROM winning_versions WHERE NOT withdrawn
