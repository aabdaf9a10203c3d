-- uses: stream_download_ledger
SELECT * EXCLUDE (failures) FROM stream_download_ledger
