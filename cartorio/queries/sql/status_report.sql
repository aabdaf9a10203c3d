-- uses: recent_runs
SELECT recent_runs.* EXCLUDE (recency), id_arquivo, grupo_arquivo, nome_arquivo, files.status AS file_status,
       data_inicio, data_fim,
       files.total_registros AS file_total_registros, registros_invalidos, files.erro_mensagem AS file_erro_mensagem
FROM recent_runs LEFT JOIN controle_arquivos AS files USING (id_execucao) WHERE recency = 1
