-- uses: establishment_view
SELECT uf, porte_empresa_descricao, count(*) AS establishments, count(DISTINCT cnpj_basico) AS companies,
       count(*) FILTER (snapshot_date >= (SELECT max(snapshot_date) FROM controle_sincronizacao
       WHERE status = 'SUCESSO')) AS up_to_date
FROM establishment_view WHERE situacao_cadastral = '02' GROUP BY uf, porte_empresa_descricao
