WITH points AS (
    SELECT grupo_arquivo, total_registros / 1e6 AS x, date_diff('microsecond', data_inicio, data_fim) / 1e6 AS y
    FROM controle_arquivos WHERE status = 'SUCESSO' AND total_registros IS NOT NULL AND data_fim > data_inicio
)
SELECT grupo_arquivo, count(*) AS files, if(count(DISTINCT x) > 1, regr_intercept(y, x), avg(y)) AS base_seconds,
       if(count(DISTINCT x) > 1, regr_slope(y, x), 0) AS seconds_per_million,
       base_seconds + seconds_per_million * max(x) AS forecast_seconds
FROM points GROUP BY grupo_arquivo
