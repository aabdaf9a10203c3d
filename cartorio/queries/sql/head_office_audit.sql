WITH companies AS (
    SELECT if(length(cnpj_basico) < 8, lpad(cnpj_basico, 8, '0'), cnpj_basico) AS company, count(*) AS establishments,
           count(*) FILTER (identificador_matriz_filial = '1') AS head_offices,
           count(*) FILTER (identificador_matriz_filial IS DISTINCT FROM '1' AND situacao_cadastral = '02')
               AS active_branches,
           min(situacao_cadastral) FILTER (identificador_matriz_filial = '1') AS head_office_status
    FROM estabelecimentos GROUP BY company
)
SELECT company AS cnpj_basico,
       CASE WHEN head_offices = 0 THEN 'no_head_office' WHEN head_offices > 1 THEN 'several_head_offices'
            WHEN head_office_status = '08' AND active_branches > 0 THEN 'closed_with_active_branch' END AS finding,
       establishments, head_offices, active_branches
FROM companies WHERE finding IS NOT NULL
