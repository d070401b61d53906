SELECT district_id, strftime(report_date, '%Y-%m') AS month, CAST(count(*) AS INTEGER) AS days,
       exp(regr_intercept(ln(1 + greatest(cases, 0)), day(report_date) - 1)) AS start_level,
       exp(regr_slope(ln(1 + greatest(cases, 0)), day(report_date) - 1)) AS daily_factor
FROM district_days
WHERE cases IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 7
