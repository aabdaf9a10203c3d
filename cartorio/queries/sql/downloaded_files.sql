-- uses: download_ledger
SELECT snapshot_date, nome_arquivo, coalesce(caminho_local, '') AS local_path FROM download_ledger
WHERE status = 'BAIXADO'
