WITH marked AS (
    SELECT *, run_date >= max(run_date) OVER () - 1 AS is_recent FROM judged_responses
), decided AS (
    SELECT *,
           CASE WHEN is_recent THEN 'recent'
                WHEN verdict = 'ok' AND row_number() OVER (
                         PARTITION BY url, is_recent, verdict
                         ORDER BY fetched_at DESC, response_id DESC) = 1 THEN 'carried'
                ELSE 'expired' END AS action
    FROM marked
)
SELECT response_id, url, run_date, action,
       CASE WHEN action <> 'expired' THEN strlen(body) END AS stored_bytes
FROM decided
