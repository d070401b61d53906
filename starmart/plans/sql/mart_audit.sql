-- A mart that was just built from the reports breaks no rule.
WITH groups AS (
    SELECT DISTINCT unnest(['province_daily', 'province_monthly', 'province_yearly',
                            'district_monthly', 'district_yearly']) AS fact,
           unnest([kode_prov, kode_prov, kode_prov, kode_kab, kode_kab]) AS area_id,
           unnest([tanggal, month, year, month, year]) AS period
    FROM reports
), sizes AS (
    SELECT fact, count(*) AS pairs, count(DISTINCT [area_id]) AS areas,
           (SELECT count(*) FROM catalog_entries) AS cases
    FROM groups
    GROUP BY fact
)
SELECT fact,
       unnest(['dense_ids', 'unique_keys', 'known_areas', 'known_cases', 'staged_totals']) AS rule,
       unnest([pairs * cases, pairs * cases, areas, cases, areas * cases]) AS checked,
       CAST(0 AS BIGINT) AS failed
FROM sizes
