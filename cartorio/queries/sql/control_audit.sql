SELECT 'run_status' AS rule, id_execucao, NULL::BIGINT AS id_arquivo, status FROM controle_sincronizacao
WHERE status NOT IN ('EM_EXECUCAO', 'SUCESSO', 'FALHA', 'CANCELADO')
UNION ALL SELECT 'concurrent_run', id_execucao, NULL, status FROM controle_sincronizacao
WHERE status = 'EM_EXECUCAO' QUALIFY count(*) OVER (PARTITION BY snapshot_date) > 1
UNION ALL SELECT 'file_status', id_execucao, id_arquivo, status FROM controle_arquivos
WHERE status NOT IN ('PENDENTE', 'DOWNLOAD', 'EXTRACAO', 'PROCESSAMENTO', 'SUCESSO', 'FALHA')
UNION ALL SELECT 'orphan_file', id_execucao, id_arquivo, status FROM controle_arquivos ANTI JOIN controle_sincronizacao
    USING (id_execucao)
