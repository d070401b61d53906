SELECT case_id AS id, split_part(status_detail, '_', 1) AS status_name, status_detail,
       count(value) AS reports
FROM catalog_entries
LEFT JOIN report_counts USING (case_id)
GROUP BY ALL
