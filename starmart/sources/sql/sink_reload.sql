SELECT DISTINCT site_code, kode_kab AS district_id FROM case_reports
