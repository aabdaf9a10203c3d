WITH closed AS (
    SELECT id_execucao, snapshot_date, if(count(*) FILTER (files.status = 'FALHA') = 0, 'SUCESSO', 'FALHA') AS status,
           data_inicio_execucao, TIMESTAMP '2026-09-01' AS data_fim_execucao, count(id_arquivo)::INT AS total_arquivos,
           (count(*) FILTER (files.status = 'SUCESSO'))::INT AS arquivos_processados,
           (count(*) FILTER (files.status = 'FALHA'))::INT AS arquivos_falha,
           coalesce(sum(files.total_registros) FILTER (files.status = 'SUCESSO'), 0)::BIGINT AS total_registros,
           try_cast(round(date_diff('microsecond', data_inicio_execucao, TIMESTAMP '2026-09-01') / 1e6) AS INT)
               AS duracao_segundos,
           runs.erro_mensagem
    FROM controle_sincronizacao AS runs LEFT JOIN controle_arquivos AS files USING (id_execucao)
    WHERE runs.status = 'EM_EXECUCAO'
    GROUP BY id_execucao, snapshot_date, data_inicio_execucao, runs.erro_mensagem
    HAVING count(*) FILTER (files.status NOT IN ('SUCESSO', 'FALHA')) = 0
)
SELECT * FROM closed UNION ALL SELECT * FROM controle_sincronizacao ANTI JOIN closed USING (id_execucao)
