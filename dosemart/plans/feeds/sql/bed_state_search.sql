SELECT (row_number() OVER (
    ORDER BY notified_at DESC NULLS LAST, hit_id, cnes, municipio, ofertahosputi, ocuphosputi))::INT AS place, *
FROM (
    SELECT DISTINCT hit_id, notified_at, cnes, municipio, ofertahosputi, ocuphosputi
    FROM timed_bed_hits WHERE estadosigla = 'MA'
)
QUALIFY place <= 10000
