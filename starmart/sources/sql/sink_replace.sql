SELECT tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$')
FROM case_reports
