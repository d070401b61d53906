SELECT site_code, tanggal, revision_id, issued_at, kode_prov, kode_kab,
       COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$')
FROM winning_revisions
WHERE change_type = 'upsert'
