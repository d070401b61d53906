WITH kept AS (
    SELECT site_code, day, confirmation_cumulative AS counter, confirmation_new AS cases
    FROM reports
    WHERE day BETWEEN DATE '2019-12-01' AND current_date + 1 AND site_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_code, day
        ORDER BY received_at DESC NULLS LAST, counter DESC NULLS LAST, cases DESC NULLS LAST) = 1
), spans AS (
    SELECT site_code, day AS closing, day - lag(day) OVER by_site AS days,
           counter - lag(counter) OVER by_site AS gain
    FROM kept
    WHERE counter IS NOT NULL
    WINDOW by_site AS (PARTITION BY site_code ORDER BY day)
), calendar AS (
    SELECT site_code, closing, day, cases,
           gain - coalesce(sum(cases) OVER (PARTITION BY site_code, closing), 0) AS missed
    FROM (SELECT *, closing - CAST(unnest(range(days)) AS INTEGER) AS day FROM spans)
    LEFT JOIN kept USING (site_code, day)
), blank AS (
    SELECT *, count(*) OVER (PARTITION BY site_code, closing) AS blanks,
           row_number() OVER (PARTITION BY site_code, closing ORDER BY day) AS place
    FROM calendar
    WHERE cases IS NULL AND missed >= 0
)
SELECT site_code, day AS report_date,
       CAST(missed // blanks + CAST(place <= missed % blanks AS INTEGER) AS BIGINT) AS cases
FROM blank
