-- uses: establishment_view
SELECT situacao_cadastral_descricao, count(*) AS establishments,
       (row_number() OVER (ORDER BY count(*) DESC, situacao_cadastral_descricao NULLS LAST))::INT AS place
FROM establishment_view GROUP BY situacao_cadastral_descricao
