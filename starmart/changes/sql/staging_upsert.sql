SELECT site_code, tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$'), revision_id
FROM (SELECT * FROM reports ANTI JOIN winning_revisions USING (site_code, tanggal)
      UNION ALL BY NAME
      SELECT * FROM all_rows WHERE origin = 'upsert')
