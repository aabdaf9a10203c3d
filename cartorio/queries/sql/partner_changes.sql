WITH steps AS (
    SELECT cnpj_basico, snapshot_date AS later_date,
        lag(snapshot_date) OVER (PARTITION BY cnpj_basico ORDER BY snapshot_date) AS previous_date
    FROM socios GROUP BY cnpj_basico, snapshot_date QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT cnpj_basico, later_date AS snapshot_date, identificador_socio, nome_socio_razao_social, cnpj_cpf_socio,
        previous_date
    FROM steps JOIN socios USING (cnpj_basico) WHERE socios.snapshot_date = previous_date
), later AS (
    SELECT cnpj_basico, later_date AS snapshot_date, identificador_socio, nome_socio_razao_social, cnpj_cpf_socio,
        previous_date
    FROM steps JOIN socios USING (cnpj_basico) WHERE socios.snapshot_date = later_date
)
SELECT *, 'joined' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later)
