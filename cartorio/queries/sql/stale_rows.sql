SELECT * FROM (
    SELECT *, ((SELECT max(snapshot_date) FROM controle_sincronizacao WHERE status = 'SUCESSO') - snapshot_date)::INT
        AS days_behind
    FROM (
        SELECT 'empresas' AS table_name, cnpj_basico AS key_value, snapshot_date FROM empresas
        UNION ALL SELECT 'estabelecimentos', cnpj_completo, snapshot_date FROM estabelecimentos
        UNION ALL SELECT 'simples', cnpj_basico, snapshot_date FROM simples
    )
) WHERE days_behind > 0
