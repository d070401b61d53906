WITH once AS (
    SELECT *
    FROM reports
    QUALIFY site_code IS NULL OR tanggal IS NULL OR row_number() OVER (
        PARTITION BY site_code, tanggal
        ORDER BY received_at DESC NULLS LAST, [(n IS NOT NULL, n) FOR n IN counts] DESC,
                 kode_kab DESC NULLS LAST, kode_prov DESC NULLS LAST) = 1
), revised AS (
    SELECT * FROM once ANTI JOIN winning_revisions USING (site_code, tanggal)
    UNION ALL BY NAME
    SELECT * FROM all_rows WHERE origin = 'upsert'
), stages AS (
    SELECT 0 AS stage, kode_prov, month, counts FROM reports
    UNION ALL SELECT 1, kode_prov, month, counts FROM once
    UNION ALL SELECT 2, kode_prov, month, counts FROM revised
    UNION ALL SELECT 3, kode_prov, month, counts FROM revised
              WHERE month IS NOT NULL AND kode_kab IN (SELECT kode_kab FROM district_register)
), totals AS (
    SELECT kode_prov AS province_id, month, case_id,
           CAST(coalesce(sum(value) FILTER (stage = 0), 0) AS BIGINT) AS raw_total,
           CAST(coalesce(sum(value) FILTER (stage = 1), 0) AS BIGINT) AS deduplicated,
           CAST(coalesce(sum(value) FILTER (stage = 2), 0) AS BIGINT) AS amended,
           CAST(coalesce(sum(value) FILTER (stage = 3), 0) AS BIGINT) AS total
    FROM (SELECT *, CAST(generate_subscripts(counts, 1) AS INTEGER) AS case_id, unnest(counts) AS value
          FROM stages)
    GROUP BY ALL
)
SELECT province_id, month, case_id, raw_total, deduplicated - raw_total AS from_repeats,
       amended - deduplicated AS from_revisions, total - amended AS from_rejects, total
FROM totals
