-- uses: establishment_view
SELECT id_socio, socios.cnpj_basico, socios.snapshot_date, cnpj_cpf_socio, cnpj_completo IS NOT NULL AS found,
       cnpj_formatado, razao_social, situacao_cadastral_descricao, uf
FROM socios LEFT JOIN establishment_view ON cnpj_completo = cnpj_cpf_socio WHERE identificador_socio = '1'
