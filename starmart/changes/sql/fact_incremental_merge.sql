WITH before AS (
    SELECT row_number() OVER (ORDER BY case_id, kode_kab, month) AS id,
           kode_kab, month, case_id, sum(value) AS total
    FROM report_counts
    GROUP BY kode_kab, month, case_id
), after AS (
    SELECT kode_kab, month, case_id, sum(value) AS total
    FROM (SELECT * FROM report_counts ANTI JOIN winning_revisions USING (site_code, tanggal)
          UNION ALL BY NAME
          SELECT * FROM all_counts WHERE origin = 'upsert')
    GROUP BY ALL
)
SELECT coalesce(b.id, (SELECT count(*) FROM before) + row_number() OVER (
           PARTITION BY b.id IS NULL ORDER BY a.case_id, a.kode_kab, a.month)) AS id,
       a.kode_kab AS district_id, a.case_id, a.month, CAST(a.total AS DOUBLE) AS total,
       CASE WHEN b.id IS NULL THEN 'inserted'
            WHEN a.total IS DISTINCT FROM b.total THEN 'updated' ELSE 'unchanged' END AS change
FROM after a
LEFT JOIN before b ON a.case_id = b.case_id AND a.kode_kab IS NOT DISTINCT FROM b.kode_kab
                  AND a.month IS NOT DISTINCT FROM b.month
