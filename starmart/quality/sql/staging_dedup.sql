SELECT site_code, tanggal, count(*) OVER report AS copies,
       count(DISTINCT CAST(counts AS VARCHAR)) OVER report AS versions, received_at,
       COLUMNS('_(dikarantina|discarded|meninggal|sembuh|diisolasi)$')
FROM reports
WHERE site_code IS NOT NULL AND tanggal IS NOT NULL
WINDOW report AS (PARTITION BY site_code, tanggal)
QUALIFY copies > 1 AND row_number() OVER (
    report ORDER BY received_at DESC NULLS LAST,
                    [(n IS NOT NULL, coalesce(n, 0)) FOR n IN counts] DESC) = 1
