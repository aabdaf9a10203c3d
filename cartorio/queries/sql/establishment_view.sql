SELECT cnpj_completo,
       format('{}.{}.{}/{}-{}', cnpj_completo[1:2], cnpj_completo[3:5], cnpj_completo[6:8], cnpj_completo[9:12],
           cnpj_completo[13:14])
           AS cnpj_formatado,
       cnpj_basico, cnpj_ordem, cnpj_dv, razao_social, natureza_juridica,
       (SELECT descricao FROM codigos WHERE grupo = 'Naturezas' AND codigo = natureza_juridica)
           AS natureza_juridica_descricao,
       qualificacao_responsavel,
       (SELECT descricao FROM codigos WHERE grupo = 'Qualificacoes' AND codigo = qualificacao_responsavel)
           AS qualificacao_responsavel_descricao,
       capital_social, porte_empresa,
       coalesce(MAP {'00': 'Não Informado', '01': 'Micro Empresa', '03': 'Empresa de Pequeno Porte',
           '05': 'Demais'}[porte_empresa],
                porte_empresa) AS porte_empresa_descricao,
       ente_federativo_responsavel, identificador_matriz_filial,
       coalesce(MAP {'1': 'Matriz', '2': 'Filial'}[identificador_matriz_filial], 'Desconhecido') AS tipo_unidade,
       nome_fantasia, situacao_cadastral,
       coalesce(MAP {'01': 'Nula', '02': 'Ativa', '03': 'Suspensa', '04': 'Inapta',
           '08': 'Baixada'}[situacao_cadastral],
                situacao_cadastral) AS situacao_cadastral_descricao,
       data_situacao_cadastral, motivo_situacao_cadastral,
       (SELECT descricao FROM codigos WHERE grupo = 'Motivos' AND codigo = motivo_situacao_cadastral)
           AS motivo_situacao_cadastral_descricao,
       data_inicio_atividade, cnae_fiscal,
       (SELECT descricao FROM codigos WHERE grupo = 'Cnaes' AND codigo = cnae_fiscal) AS cnae_fiscal_descricao,
       cnae_fiscal_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro, cep, uf, municipio,
       (SELECT descricao FROM codigos WHERE grupo = 'Municipios' AND codigo = municipio) AS municipio_descricao,
       nome_cidade_exterior, pais,
       (SELECT descricao FROM codigos WHERE grupo = 'Paises' AND codigo = pais) AS pais_descricao,
       ddd_1, telefone_1, ddd_2, telefone_2, ddd_fax, fax, correio_eletronico, situacao_especial,
           data_situacao_especial,
       simples.* EXCLUDE (cnpj_basico, snapshot_date, data_carga), estabelecimentos.snapshot_date,
           estabelecimentos.data_carga
FROM estabelecimentos LEFT JOIN empresas USING (cnpj_basico) LEFT JOIN simples USING (cnpj_basico)
