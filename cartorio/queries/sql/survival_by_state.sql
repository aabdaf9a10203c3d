WITH lives AS (
    SELECT uf, coalesce(situacao_cadastral = '08', false) AS is_closed,
           if(is_closed, data_situacao_cadastral, snapshot_date) AS last_seen,
           ((last_seen - data_inicio_atividade) * 4 // 1461)::INT AS age
    FROM estabelecimentos WHERE last_seen BETWEEN data_inicio_atividade AND snapshot_date
), ages AS (
    SELECT uf, age,
           (SELECT count(*) FROM lives AS other WHERE other.uf IS NOT DISTINCT FROM lives.uf AND other.age >= lives.age)
               AS at_risk,
           count(*) FILTER (is_closed) AS closed
    FROM lives GROUP BY uf, age
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY uf ORDER BY age) AS surviving_share FROM ages
