SELECT DISTINCT hit_id FROM vaccination_hits
WHERE estabelecimento_uf = 'MA' AND estabelecimento_municipio_nome = 'PINHEIRO' AND hit_id IS NOT NULL
