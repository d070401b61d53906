SELECT tanggal, year, count(*) AS reports FROM reports GROUP BY tanggal, year
