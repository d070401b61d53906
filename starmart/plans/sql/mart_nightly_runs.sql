WITH served AS (
    SELECT night.run_date, u.response_id
    FROM (SELECT DISTINCT run_date FROM api_responses) night
    JOIN usable_responses u ON u.run_date <= night.run_date
    QUALIFY row_number() OVER (PARTITION BY night.run_date, url
                               ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT served.run_date, kode_kab AS district_id, case_id, year, CAST(sum(value) AS DOUBLE) AS total
FROM served
JOIN feed_counts USING (response_id)
GROUP BY ALL
