SELECT site_code, year,
       CAST(sum(COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$')) AS BIGINT)
FROM reports
GROUP BY site_code, year
