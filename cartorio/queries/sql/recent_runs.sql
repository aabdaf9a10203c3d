SELECT (row_number() OVER (ORDER BY data_inicio_execucao DESC, id_execucao DESC))::INT AS recency, *
FROM controle_sincronizacao QUALIFY recency <= 5
