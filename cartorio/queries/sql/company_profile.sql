-- uses: current_partner_rows
SELECT cnpj_basico, razao_social, capital_social, count(cnpj_completo) AS establishments,
       count(*) FILTER (situacao_cadastral = '02') AS active_establishments, count(DISTINCT uf) AS states,
       min(data_inicio_atividade) AS first_opened, coalesce(list_size, 0) AS partners, opcao_pelo_simples
FROM empresas LEFT JOIN estabelecimentos USING (cnpj_basico) LEFT JOIN simples USING (cnpj_basico)
LEFT JOIN (SELECT cnpj_basico, count(*) AS list_size FROM current_partner_rows GROUP BY ALL) USING (cnpj_basico)
GROUP BY ALL
