SELECT id_execucao, snapshot_date, data_inicio_execucao AS started_at, data_fim_execucao AS finished_at,
       count(id_arquivo) AS total_files, count(*) FILTER (files.status = 'SUCESSO') AS successful,
       count(*) FILTER (files.status = 'FALHA') AS failed,
       coalesce(sum(files.total_registros), 0)::BIGINT AS total_rows_written,
       coalesce(sum(registros_invalidos), 0)::BIGINT AS total_rows_invalid,
       coalesce(list(nome_arquivo ORDER BY nome_arquivo) FILTER (files.status = 'FALHA'), []) AS failed_files
FROM controle_sincronizacao LEFT JOIN controle_arquivos AS files USING (id_execucao) GROUP BY ALL
