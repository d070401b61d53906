SELECT kode_prov AS province_id, kode_kab AS district_id, CAST(population AS DOUBLE) AS population
FROM district_register
