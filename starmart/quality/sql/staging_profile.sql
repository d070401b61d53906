SELECT kode_prov AS province_id, case_id, count(*) AS row_count, count(*) - count(value) AS nulls,
       count(*) FILTER (value = 0) AS zeros, count(*) FILTER (value < 0) AS negatives,
       min(value) AS minimum, max(value) AS maximum, avg(value) AS mean, median(value) AS median
FROM report_counts
GROUP BY ALL
