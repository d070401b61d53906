SELECT today.district_id, today.report_date, today.cases,
       CAST(sum(recent.cases) AS BIGINT) AS cases_7d,
       CAST(sum(recent.deaths) AS BIGINT) AS deaths_7d,
       CAST(count(recent.cases) AS INTEGER) AS days_7d, avg(recent.cases) AS mean_cases_7d
FROM district_days today
JOIN district_days recent ON recent.district_id = today.district_id
                         AND recent.report_date BETWEEN today.report_date - 6 AND today.report_date
GROUP BY ALL
