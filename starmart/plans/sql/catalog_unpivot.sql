WITH sums AS (
    SELECT kode_prov, month, name, sum(value) AS total
    FROM (SELECT kode_prov, month,
                 unnest(counts || [confirmation_new, confirmation_cumulative]) AS value,
                 unnest((SELECT list(status_detail ORDER BY case_id) FROM catalog_entries)
                        || ['confirmation_new', 'confirmation_cumulative']) AS name
          FROM reports)
    GROUP BY ALL
)
SELECT DISTINCT kode_prov AS province_id, month, id AS case_id, CAST(total AS DOUBLE) AS total
FROM sums
JOIN measure_catalog ON lower(status_detail) = name
WHERE id IS NOT NULL
