-- uses: establishment_view
SELECT uf, porte_empresa_descricao, count(*) AS head_offices, count(*) FILTER (opcao_pelo_simples = 'S') AS in_simples,
       count(*) FILTER (opcao_mei = 'S') AS in_mei, in_simples / head_offices AS simples_share
FROM establishment_view WHERE situacao_cadastral = '02' AND identificador_matriz_filial = '1' GROUP BY uf,
    porte_empresa_descricao
