-- uses: establishment_view
SELECT cnpj_formatado, razao_social, situacao_cadastral_descricao, municipio_descricao FROM establishment_view
WHERE cnpj_completo = '88986217000100'
