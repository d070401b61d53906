SELECT r.url, count(*) AS fetches, count(*) FILTER (r.verdict <> 'ok') AS failures,
       good.response_id AS last_good_id, good.run_date AS last_good_run,
       CAST((SELECT max(run_date) FROM api_responses) - good.run_date AS INTEGER) AS stale_days,
       count(*) FILTER (good.url IS NULL OR (r.fetched_at, r.response_id)
                        > (good.fetched_at, good.response_id)) AS failures_since
FROM judged_responses r
LEFT JOIN usable_responses good ON good.url = r.url AND good.is_latest
GROUP BY r.url, good.response_id, good.run_date
