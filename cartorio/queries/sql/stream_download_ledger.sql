SELECT snapshot_date, nome_arquivo,
       first(grupo_arquivo ORDER BY event_time, event_id) AS grupo_arquivo,
       last(status ORDER BY event_time, event_id) AS status,
       last(tamanho_bytes ORDER BY event_time, event_id) FILTER (tamanho_bytes IS NOT NULL) AS tamanho_bytes,
       last(caminho_local ORDER BY event_time, event_id) FILTER (caminho_local IS NOT NULL) AS caminho_local,
       min(event_time) AS data_inicio, max(event_time) AS data_fim,
       nullif(left(last(erro_mensagem ORDER BY event_time, event_id), 2000), '') AS erro_mensagem,
       count(DISTINCT event_id) FILTER (status = 'FALHA') AS failures
FROM download_events GROUP BY snapshot_date, nome_arquivo
