WITH feed AS (
    SELECT *
    FROM all_rows
    WHERE origin = 'feed' AND is_latest AND kode_kab IS NOT NULL AND tanggal IS NOT NULL
)
SELECT kode_kab AS district_id, month,
       count(*) FILTER (origin = 'report') AS kept_rows,
       count(*) FILTER (origin = 'feed') AS feed_rows,
       CAST(sum(counts[4]) AS BIGINT) AS deaths, CAST(sum(counts[5]) AS BIGINT) AS recovered
FROM (SELECT * FROM reports ANTI JOIN feed USING (kode_kab, tanggal)
      UNION ALL BY NAME
      SELECT * FROM feed)
GROUP BY ALL
