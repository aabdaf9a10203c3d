SELECT snapshot_date, count(id_execucao) AS runs,
       CASE WHEN 'SUCESSO' IN list(status) THEN 'done'
           WHEN 'EM_EXECUCAO' IN list(status) THEN 'running' ELSE 'pending' END AS state,
       state = 'pending' AS needs_sync
FROM controle_sincronizacao FULL JOIN (SELECT DISTINCT snapshot_date FROM zip_archives) USING (snapshot_date)
GROUP BY snapshot_date
