SELECT run_date, response_id, position, tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       counts[1] AS closecontact_dikarantina, counts[2] AS closecontact_discarded,
       counts[3] AS closecontact_meninggal, counts[4] AS confirmation_meninggal,
       counts[5] AS confirmation_sembuh, counts[6] AS probable_diisolasi,
       counts[7] AS probable_discarded, counts[8] AS probable_meninggal,
       counts[9] AS suspect_diisolasi, counts[10] AS suspect_discarded,
       counts[11] AS suspect_meninggal
FROM feed_rows
