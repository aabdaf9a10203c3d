SELECT uf, date_trunc('month', event_date)::DATE AS month_start, count(*) FILTER (change = 1) AS opened,
       count(*) FILTER (change = -1) AS closed,
       (sum(sum(change)) OVER (PARTITION BY uf ORDER BY min(event_date)))::BIGINT AS running_balance
FROM (
    SELECT uf, data_inicio_atividade AS event_date, 1 AS change FROM estabelecimentos
    UNION ALL SELECT uf, data_situacao_cadastral, -1 FROM estabelecimentos WHERE situacao_cadastral = '08'
)
WHERE event_date IS NOT NULL GROUP BY 1, 2
