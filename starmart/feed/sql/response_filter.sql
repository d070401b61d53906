SELECT response_id, url, status_code, verdict,
       CASE WHEN verdict IN ('ok', 'empty')
            THEN CAST(json_array_length(content) AS BIGINT) END AS record_count
FROM judged_responses
