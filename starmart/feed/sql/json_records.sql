SELECT response_id, position,
       record ->> 'site_code' AS site_code,
       record ->> 'kode_kab' AS kode_kab,
       record ->> 'tanggal' AS tanggal,
       CAST(len(json_keys(record)) AS INTEGER) AS fields
FROM feed_records
