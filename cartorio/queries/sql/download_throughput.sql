SELECT snapshot_date, grupo_arquivo, count(*) FILTER (status = 'BAIXADO') AS downloaded,
       count(*) FILTER (status = 'FALHA') AS failed,
       coalesce(sum(tamanho_bytes) FILTER (status = 'BAIXADO'), 0)::BIGINT AS total_bytes,
       coalesce(sum(tamanho_bytes) FILTER (is_timed) / 1048576 / sum(duration_seconds) FILTER (is_timed), 0)
           AS mb_per_second
FROM (
    SELECT DISTINCT *, status = 'BAIXADO' AND tamanho_bytes IS NOT NULL AND isfinite(duration_seconds)
        AND duration_seconds > 0 AS is_timed
    FROM download_events
)
GROUP BY ALL
