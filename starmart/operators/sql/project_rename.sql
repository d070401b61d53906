SELECT tanggal AS date, kode_prov AS province_id, kode_kab AS district_id,
       confirmation_new AS cases, confirmation_meninggal AS deaths, confirmation_sembuh AS recovered
FROM case_reports
