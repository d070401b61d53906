-- Definitions that every sql/NAME.sql may use. DuckDB evaluates only those that a query needs.
WITH catalog_entries AS (
    SELECT CAST(generate_subscripts(names, 1) AS INTEGER) AS case_id, unnest(names) AS status_detail
    FROM (SELECT ['closecontact_dikarantina', 'closecontact_discarded', 'closecontact_meninggal',
                  'confirmation_meninggal', 'confirmation_sembuh', 'probable_diisolasi',
                  'probable_discarded', 'probable_meninggal', 'suspect_diisolasi',
                  'suspect_discarded', 'suspect_meninggal'] AS names)
),

-- Every response with its verdict, and the records of the usable ones.
judged_responses AS (
    SELECT *,
           CASE WHEN status_code IS NULL THEN 'no_answer'
                WHEN status_code <> 200 THEN 'http_error'
                WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
                WHEN json_type(content) IS DISTINCT FROM 'ARRAY' THEN 'no_content'
                WHEN json_array_length(content) = 0 THEN 'empty'
                WHEN list_distinct(json_type(content, '$[*]')) = ['OBJECT'] THEN 'ok'
                ELSE 'no_content' END AS verdict
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$.data.content' END AS content
          FROM api_responses)
),
usable_responses AS (
    SELECT response_id, url, run_date, fetched_at, content,
           lag(response_id) OVER by_url AS previous_id,
           lead(response_id) OVER by_url IS NULL AS is_latest
    FROM judged_responses
    WHERE verdict = 'ok'
    WINDOW by_url AS (PARTITION BY url ORDER BY fetched_at, response_id)
),
feed_records AS (
    SELECT response_id, run_date, is_latest, unnest(records) AS record,
           CAST(generate_subscripts(records, 1) AS INTEGER) AS position
    FROM (SELECT *, content -> '$[*]' AS records FROM usable_responses)
),
-- A record's text fields, and its 11 measures as the list "counts".
feed_rows AS (
    SELECT response_id, run_date, is_latest, position,
           record ->> 'tanggal' AS tanggal,
           record ->> 'kode_prov' AS kode_prov, record ->> 'nama_prov' AS nama_prov,
           record ->> 'kode_kab' AS kode_kab, record ->> 'nama_kab' AS nama_kab,
           [CASE WHEN regexp_full_match(sent, '-?[0-9]+(\.0+)?')
                 THEN TRY_CAST(split_part(sent, '.', 1) AS BIGINT) END
            FOR sent IN [record ->> name FOR name IN names]] AS counts
    FROM (SELECT *, (SELECT list(status_detail ORDER BY case_id) FROM catalog_entries) AS names
          FROM feed_records)
),
-- Every value of every record that is not an object, under its dotted name.
feed_values AS (
    WITH RECURSIVE nested(run_date, field, value) AS (
        SELECT run_date, CAST(NULL AS VARCHAR), record FROM feed_records
        UNION ALL
        SELECT run_date, concat_ws('.', field, name), value -> name
        FROM (SELECT *, unnest(json_keys(value)) AS name FROM nested)
    )
    SELECT *, json_type(value) AS kind FROM nested WHERE kind <> 'OBJECT'
),

-- The latest applicable revision of each report.
winning_revisions AS (
    SELECT *
    FROM report_revisions
    WHERE site_code IS NOT NULL AND tanggal IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY site_code, tanggal
                               ORDER BY issued_at DESC, revision_id DESC) = 1
),

-- Staged reports, winning upserts and feed records side by side, each with its day, month and year.
all_rows AS NOT MATERIALIZED (
    SELECT *,
           TRY_CAST(regexp_extract(tanggal, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
           strftime(day, '%Y-%m') AS month,
           strftime(day, '%Y') AS year
    FROM (SELECT *,
                 [closecontact_dikarantina, closecontact_discarded, closecontact_meninggal,
                  confirmation_meninggal, confirmation_sembuh, probable_diisolasi,
                  probable_discarded, probable_meninggal, suspect_diisolasi,
                  suspect_discarded, suspect_meninggal] AS counts
          FROM (SELECT 'report' AS origin, * FROM case_reports
                UNION ALL BY NAME
                SELECT 'upsert' AS origin, * FROM winning_revisions WHERE change_type = 'upsert')
          UNION ALL BY NAME
          SELECT 'feed' AS origin, * FROM feed_rows)
),
-- The same with one row per measure: its case_id and its count, "value".
all_counts AS NOT MATERIALIZED (
    SELECT *, CAST(generate_subscripts(counts, 1) AS INTEGER) AS case_id, unnest(counts) AS value
    FROM all_rows
),
reports AS NOT MATERIALIZED (SELECT * FROM all_rows WHERE origin = 'report'),
report_counts AS NOT MATERIALIZED (SELECT * FROM all_counts WHERE origin = 'report'),
feed_counts AS NOT MATERIALIZED (SELECT * FROM all_counts WHERE origin = 'feed'),

-- Each way in which the reports spell a date, and the day that it means in the known formats.
date_spellings AS (
    SELECT tanggal,
           CAST(CASE WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d')
                     THEN try_strptime(spelled, '%Y-%m-%d')
                     WHEN regexp_full_match(spelled, '\d{4}/\d\d/\d\d')
                     THEN try_strptime(spelled, '%Y/%m/%d')
                     WHEN regexp_full_match(spelled, '\d{8}')
                     THEN try_strptime(spelled, '%Y%m%d')
                     WHEN regexp_full_match(spelled, '\d\d/\d\d/\d{4}')
                     THEN try_strptime(spelled, '%d/%m/%Y')
                     WHEN regexp_full_match(spelled, '\d\d-\d\d-\d{4}')
                     THEN try_strptime(spelled, '%d-%m-%Y') END AS DATE) AS report_date
    FROM (SELECT DISTINCT tanggal, regexp_extract(tanggal, '^[^ T]*') AS spelled FROM case_reports)
),

-- Each row that an office's fact has or should have, and what is wrong with it.
office_rows AS (
    WITH expected AS (
        SELECT (mart_id, fact, area_id, case_id, period) AS key, mart_id, fact, area_id, case_id,
               period, CAST(sum(value) AS DOUBLE) AS total
        FROM (SELECT mart_id, case_id, value,
                     unnest(['province_daily', 'province_monthly', 'province_yearly',
                             'district_monthly', 'district_yearly']) AS fact,
                     unnest([kode_prov, kode_prov, kode_prov, kode_kab, kode_kab]) AS area_id,
                     unnest([tanggal, month, month[:4], month, month[:4]]) AS period
              FROM (SELECT *, strftime(TRY_CAST(regexp_extract(tanggal, '^\d{4}-\d\d-\d\d') AS DATE),
                                       '%Y-%m') AS month
                    FROM office_staging)
              UNPIVOT INCLUDE NULLS (value FOR status_detail IN (COLUMNS('^(clo|con|pro|sus)')))
              JOIN catalog_entries USING (status_detail))
        GROUP BY ALL
    ), stored AS (
        SELECT (mart_id, fact, area_id, case_id, period) AS key, mart_id, fact, area_id, case_id,
               period, count(*) AS copies, max(total) AS total
        FROM office_facts
        GROUP BY ALL
    )
    SELECT coalesce(e.mart_id, s.mart_id) AS mart_id, coalesce(e.fact, s.fact) AS fact,
           coalesce(e.area_id, s.area_id) AS area_id, coalesce(e.case_id, s.case_id) AS case_id,
           coalesce(e.period, s.period) AS period, coalesce(s.copies, 0) AS copies,
           e.total AS expected_total, s.total AS stored_total,
           CASE WHEN s.copies IS NULL THEN 'missing'
                WHEN e.fact IS NULL THEN 'unexpected'
                WHEN s.copies > 1 THEN 'repeated'
                WHEN e.total IS DISTINCT FROM s.total THEN 'wrong_total' END AS problem
    FROM expected e FULL JOIN stored s ON e.key IS NOT DISTINCT FROM s.key
),

district_days AS (
    SELECT kode_kab AS district_id, day AS report_date,
           CAST(sum(confirmation_new) AS BIGINT) AS cases,
           CAST(sum(confirmation_meninggal) AS BIGINT) AS deaths
    FROM reports
    WHERE kode_kab IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
),
district_weeks AS (
    SELECT district_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
           CAST(count(*) AS INTEGER) AS days_reported,
           CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
           sum(cases) * 100000 / any_value(population) AS incidence
    FROM district_days
    LEFT JOIN district_register ON kode_kab = district_id AND population > 0
    GROUP BY ALL
)
