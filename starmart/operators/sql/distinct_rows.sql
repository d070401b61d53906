SELECT DISTINCT kode_prov, nama_prov, kode_kab, nama_kab FROM case_reports
