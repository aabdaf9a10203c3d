WITH RECURSIVE partner_rows AS (
    SELECT * FROM socios SEMI JOIN empresas USING (cnpj_basico)
), links AS (
    SELECT cnpj_basico AS a, cnpj_cpf_socio[1:8] AS b FROM partner_rows
    WHERE identificador_socio = '1' AND length(cnpj_cpf_socio) = 14
        AND cnpj_cpf_socio[1:8] IN (SELECT cnpj_basico FROM empresas)
    UNION SELECT cnpj_basico, min(cnpj_basico) OVER (PARTITION BY cnpj_cpf_socio, nome_socio_razao_social)
    FROM partner_rows
    WHERE identificador_socio = '2' AND cnpj_cpf_socio IS NOT NULL AND nome_socio_razao_social <> ''
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), least_reached(cnpj_basico, group_id) USING KEY (cnpj_basico) AS (
    SELECT cnpj_basico, cnpj_basico FROM empresas
    UNION ALL
    SELECT b, min(lowered.group_id)
    FROM least_reached AS lowered JOIN both_ways ON a = lowered.cnpj_basico
    JOIN recurring.least_reached AS so_far ON so_far.cnpj_basico = b
    WHERE lowered.group_id < so_far.group_id GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM least_reached
