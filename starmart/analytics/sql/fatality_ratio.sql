WITH years AS (
    SELECT kode_kab AS district_id, year,
           CAST(coalesce(sum(value) FILTER (case_id = 4), 0) AS BIGINT) AS deaths,
           CAST(coalesce(sum(value) FILTER (case_id = 5), 0) AS BIGINT) AS recovered,
           CAST(coalesce(sum(value) FILTER (case_id IN (3, 8, 11)), 0) AS BIGINT) AS other_deaths,
           CASE WHEN deaths >= 0 AND recovered >= 0 AND deaths + recovered > 0
                THEN deaths / (deaths + recovered) END AS fatality
    FROM report_counts
    WHERE kode_kab IS NOT NULL AND day IS NOT NULL
    GROUP BY kode_kab, year
)
SELECT *, CASE WHEN fatality IS NOT NULL
               THEN rank() OVER (PARTITION BY year ORDER BY fatality DESC) END AS standing
FROM years
