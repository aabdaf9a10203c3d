-- uses: current_partner_rows
SELECT id_socio, cnpj_basico, razao_social, current_partner_rows.snapshot_date, identificador_socio,
       nome_socio_razao_social,
       cnpj_cpf_socio, data_entrada_sociedade,
       (SELECT descricao FROM codigos WHERE grupo = 'Qualificacoes' AND codigo = qualificacao_socio)
           AS qualificacao_socio_descricao,
       (SELECT descricao FROM codigos WHERE grupo = 'Paises' AND codigo = pais) AS pais_descricao
FROM current_partner_rows LEFT JOIN empresas USING (cnpj_basico)
