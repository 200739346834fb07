WITH RECURSIVE sites AS (
    SELECT DISTINCT estabelecimento_valor AS id, estalecimento_nofantasia AS name,
        estabelecimento_razaosocial AS organization, estabelecimento_uf AS state, estabelecimento_municipio_nome AS city
    FROM vaccination_records WHERE estabelecimento_valor IS NOT NULL
),
links AS (
    SELECT a.id, b.id AS other FROM sites a JOIN sites b USING (name, organization, state, city)
    UNION
    SELECT a.id, b.id FROM sites a JOIN sites b ON ltrim(a.id, '0') = ltrim(b.id, '0')
),
reach AS (FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id)
SELECT id AS institution_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
