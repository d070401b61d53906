SELECT tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$'),
       site_code, coalesce(received_at, issued_at) AS received_at
FROM (SELECT * FROM case_reports
      UNION ALL BY NAME
      SELECT * FROM report_revisions WHERE change_type = 'upsert')
