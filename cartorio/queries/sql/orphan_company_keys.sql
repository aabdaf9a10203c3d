SELECT cnpj_basico,
       (SELECT count(*) FROM estabelecimentos WHERE cnpj_basico = orphans.cnpj_basico) AS establishments,
       (SELECT count(*) FROM socios WHERE cnpj_basico = orphans.cnpj_basico) AS partner_rows,
       (SELECT count(*) FROM simples WHERE cnpj_basico = orphans.cnpj_basico) AS tax_rows,
       length(cnpj_basico) < 8 AND lpad(cnpj_basico, 8, '0') IN (SELECT cnpj_basico FROM empresas) AS fixable_by_padding
FROM (
    SELECT cnpj_basico FROM estabelecimentos UNION SELECT cnpj_basico FROM socios UNION SELECT cnpj_basico FROM simples
    EXCEPT SELECT cnpj_basico FROM empresas
) AS orphans
