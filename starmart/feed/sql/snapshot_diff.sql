WITH sides AS (
    SELECT u.response_id, true AS is_new, kode_kab, tanggal, case_id, value
    FROM usable_responses u JOIN feed_counts c ON c.response_id = u.response_id
    WHERE previous_id IS NOT NULL
    UNION ALL
    SELECT u.response_id, false, kode_kab, tanggal, case_id, value
    FROM usable_responses u JOIN feed_counts c ON c.response_id = u.previous_id
)
SELECT response_id, kode_kab AS district_id, tanggal AS date, case_id,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'restated'
            ELSE 'removed' END AS change,
       CAST(sum(value) FILTER (NOT is_new) AS BIGINT) AS old_total,
       CAST(sum(value) FILTER (is_new) AS BIGINT) AS new_total
FROM sides
GROUP BY response_id, kode_kab, tanggal, case_id
HAVING change <> 'restated' OR old_total IS DISTINCT FROM new_total
