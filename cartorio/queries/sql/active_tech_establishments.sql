-- uses: establishment_view
SELECT cnpj_completo, cnpj_formatado, razao_social, municipio_descricao, cnae_fiscal_descricao FROM establishment_view
WHERE situacao_cadastral = '02' AND uf = 'SP' AND starts_with(cnae_fiscal, '62') ORDER BY cnpj_completo LIMIT 100
