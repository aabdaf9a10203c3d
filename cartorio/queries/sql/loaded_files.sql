SELECT snapshot_date, nome_arquivo, coalesce(last(files.total_registros ORDER BY id_arquivo), 0) AS total_registros,
       count(*) AS times_loaded
FROM controle_arquivos AS files JOIN controle_sincronizacao USING (id_execucao)
WHERE files.status = 'SUCESSO' GROUP BY ALL
