SELECT natureza_juridica, porte_empresa, descricao AS natureza_juridica_descricao, count(*) AS companies,
       count(capital_social) AS with_capital, sum(capital_social)::DECIMAL(28, 2) AS total_capital,
           max(capital_social) AS max_capital
FROM empresas LEFT JOIN codigos ON grupo = 'Naturezas' AND codigo = natureza_juridica GROUP BY ALL
