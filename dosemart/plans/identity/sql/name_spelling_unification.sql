WITH spellings AS (
    SELECT column_name, spelling, count(*) AS record_count,
        trim(regexp_replace(upper(strip_accents(spelling)), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ') AS plain_form
    FROM vaccination_records UNPIVOT (
        spelling FOR column_name IN (
            vacina_fabricante_nome, estalecimento_nofantasia, estabelecimento_municipio_nome, paciente_endereco_nmmunicipio))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY column_name, plain_form ORDER BY record_count DESC, spelling) AS preferred
FROM spellings
