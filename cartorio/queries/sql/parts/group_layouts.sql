-- The width of each field in source order; null for dates and amounts.
SELECT * FROM (VALUES
    ('Empresas', [8, 150, 4, 2, NULL, 2, 50]),
    ('Estabelecimentos', [8, 4, 2, 1, 55, 2, NULL, 2, 55, 3, NULL, 10, 1000, 20, 60, 6, 156, 50, 8, 2, 4,
                          4, 9, 4, 9, 4, 9, 115, 23, NULL]),
    ('Socios', [8, 1, 150, 14, 2, NULL, 3, 11, 60, 2, 1]),
    ('Simples', [8, 1, NULL, NULL, 1, NULL, NULL]),
    ('Cnaes', [10, 255]), ('Motivos', [2, 255]), ('Municipios', [4, 255]),
    ('Naturezas', [4, 255]), ('Paises', [3, 255]), ('Qualificacoes', [2, 255])
) AS layouts(grupo, widths)
