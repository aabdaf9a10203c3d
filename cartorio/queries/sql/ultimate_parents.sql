-- uses: current_partner_rows
WITH RECURSIVE ownership AS (
    SELECT DISTINCT cnpj_basico AS owned, cnpj_cpf_socio[1:8] AS holder FROM current_partner_rows
    WHERE identificador_socio = '1' AND length(cnpj_cpf_socio) = 14 AND cnpj_cpf_socio[1:8] <> cnpj_basico
), reached(company, parent, depth) USING KEY (company, parent) AS (
    SELECT owned, holder, 1 FROM ownership WHERE holder NOT IN (SELECT owned FROM ownership)
    UNION ALL
    SELECT DISTINCT owned, newest.parent, newest.depth + 1
    FROM reached AS newest JOIN ownership ON holder = newest.company
    ANTI JOIN recurring.reached AS so_far ON so_far.company = owned AND so_far.parent = newest.parent
)
SELECT owned AS cnpj_basico, parent AS parent_cnpj_basico, depth
FROM (SELECT DISTINCT owned FROM ownership) LEFT JOIN reached ON company = owned
