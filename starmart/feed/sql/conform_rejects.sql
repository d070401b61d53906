WITH checked AS (
    SELECT response_id, position, field,
           json_exists(record, '$.' || field) AS is_present, record ->> field AS raw_value
    FROM (SELECT *,
                 unnest((SELECT ['tanggal'] || list(status_detail) FROM catalog_entries)) AS field
          FROM feed_records)
)
SELECT response_id, position, field,
       CASE WHEN NOT is_present THEN 'missing'
            WHEN raw_value IS NULL THEN NULL
            WHEN field = 'tanggal' THEN
                CASE WHEN TRY_CAST(regexp_extract(raw_value, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL
                     THEN 'bad_date' END
            WHEN NOT regexp_full_match(raw_value, '-?\d+(\.0+)?')
                 OR TRY_CAST(raw_value AS BIGINT) IS NULL THEN 'not_whole_number' END AS reason,
       raw_value
FROM checked
WHERE reason IS NOT NULL
