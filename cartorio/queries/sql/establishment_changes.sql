-- uses: last_establishments
WITH incoming AS (
    SELECT * FROM last_establishments QUALIFY snapshot_date = max(snapshot_date) OVER ()
), sides AS (
    SELECT cnpj_completo, situacao_cadastral AS status, true AS is_stored,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (cnpj_completo, snapshot_date, data_carga)))) AS content
    FROM estabelecimentos
    UNION ALL SELECT cnpj_completo, situacao_cadastral, false,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (cnpj_completo, snapshot_date))))
    FROM incoming
)
SELECT cnpj_completo,
       CASE WHEN earlier.content IS NULL THEN 'new' WHEN later.content IS NULL THEN 'absent' ELSE 'changed' END
           AS change_type,
       coalesce(list_filter(json_keys(earlier.content),
           lambda name: json_extract(earlier.content, name) <> json_extract(later.content, name)), [])
               AS changed_columns,
       earlier.status AS old_status, later.status AS new_status
FROM (FROM sides WHERE is_stored) AS earlier FULL JOIN (FROM sides WHERE NOT is_stored) AS later USING (cnpj_completo)
WHERE earlier.content IS DISTINCT FROM later.content
