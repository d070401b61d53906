WITH days AS (
    SELECT kode_prov, day, sum(confirmation_new) AS cases, sum(confirmation_meninggal) AS deaths
    FROM reports
    GROUP BY ALL
)
SELECT c.kode_prov AS province_id, CAST(d.day - c.day AS INTEGER) AS lag_days, count(*) AS pairs,
       CASE WHEN min(c.cases) < max(c.cases) AND min(d.deaths) < max(d.deaths)
            THEN corr(c.cases, d.deaths) END AS correlation
FROM days c
JOIN days d ON d.kode_prov = c.kode_prov AND d.day BETWEEN c.day AND c.day + 28
WHERE c.cases IS NOT NULL AND d.deaths IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 30
