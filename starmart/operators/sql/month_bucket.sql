SELECT tanggal, month, count(*) AS reports FROM reports GROUP BY tanggal, month
