SELECT id_arquivo, grupo_arquivo, nome_arquivo, date_diff('microsecond', data_inicio, data_fim) / 1e6 AS seconds,
       if(seconds > 0, coalesce(total_registros, 0) / seconds, 0) AS rows_per_second
FROM controle_arquivos WHERE status = 'SUCESSO'
