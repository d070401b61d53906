SELECT kode_kab AS district_id, case_id, month, CAST(sum(value) AS DOUBLE) AS total
FROM feed_counts
WHERE is_latest
GROUP BY ALL
