SELECT * FROM socios QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cnpj_basico)
