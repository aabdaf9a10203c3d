SELECT * FROM (VALUES
    ('empresas', (SELECT count(*) FROM empresas)), ('estabelecimentos', (SELECT count(*) FROM estabelecimentos)),
    ('socios', (SELECT count(*) FROM socios)), ('simples', (SELECT count(*) FROM simples))
) AS counts(table_name, row_count)
