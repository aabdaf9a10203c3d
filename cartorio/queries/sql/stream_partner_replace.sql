-- uses: partners_after_load
SELECT snapshot_date, cnpj_basico, count(*) AS partners,
       count(*) FILTER (identificador_socio = '1') AS corporate_partners,
       max(data_entrada_sociedade) AS latest_entry, count(id_socio) = 0 AS from_stream
FROM partners_after_load GROUP BY ALL
