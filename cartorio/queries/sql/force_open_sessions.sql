SELECT * EXCLUDE (is_stuck) REPLACE (
    if(is_stuck, 'FALHA', status) AS status,
    if(is_stuck, TIMESTAMP '2026-09-01', data_fim_execucao) AS data_fim_execucao,
    if(is_stuck, 'Interrompida por --force', erro_mensagem) AS erro_mensagem
)
FROM (
    SELECT *, status = 'EM_EXECUCAO' AND snapshot_date IN (SELECT snapshot_date FROM zip_archives) AS is_stuck
    FROM controle_sincronizacao
)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id_execucao), 0) FROM controle_sincronizacao) + row_number() OVER (ORDER BY snapshot_date)
       AS id_execucao,
       snapshot_date, 'EM_EXECUCAO' AS status, TIMESTAMP '2026-09-01' AS data_inicio_execucao
FROM zip_archives GROUP BY snapshot_date
