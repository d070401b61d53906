WITH RECURSIVE mergers AS (
    SELECT kode_kab, merged_into FROM district_register WHERE merged_into IS NOT NULL
), reached(kode_kab, code) AS (
    SELECT kode_kab, merged_into FROM mergers
    UNION
    SELECT r.kode_kab, m.merged_into FROM reached r JOIN mergers m ON m.kode_kab = r.code
), ends AS (
    SELECT * FROM reached WHERE code NOT IN (SELECT kode_kab FROM mergers)
)
SELECT coalesce(code, kode_kab) AS district_id, year, case_id,
       count(DISTINCT kode_kab) AS source_codes, CAST(sum(value) AS BIGINT) AS total
FROM report_counts
LEFT JOIN ends USING (kode_kab)
GROUP BY ALL
