-- uses: establishment_view
SELECT municipio, (row_number() OVER (PARTITION BY municipio ORDER BY count(*) DESC, cnae_fiscal))::INT AS place,
       municipio_descricao, cnae_fiscal, cnae_fiscal_descricao, count(*) AS establishments,
       count(*) / sum(count(*)) OVER (PARTITION BY municipio) AS share
FROM establishment_view WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND cnae_fiscal IS NOT NULL
GROUP BY municipio, municipio_descricao, cnae_fiscal, cnae_fiscal_descricao QUALIFY place <= 3
