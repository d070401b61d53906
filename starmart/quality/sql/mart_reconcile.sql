WITH sides AS (
    SELECT kode_prov AS province_id, month, case_id, value AS reported, 0 AS rolled
    FROM report_counts
    UNION ALL
    SELECT listed.kode_prov, month, case_id, 0, value
    FROM report_counts LEFT JOIN district_register listed USING (kode_kab)
)
SELECT province_id, month, case_id,
       CAST(coalesce(sum(reported), 0) AS BIGINT) AS reported_total,
       CAST(coalesce(sum(rolled), 0) AS BIGINT) AS rolled_total,
       reported_total - rolled_total AS difference
FROM sides
GROUP BY province_id, month, case_id
HAVING difference <> 0
