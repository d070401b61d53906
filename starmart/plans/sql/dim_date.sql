SELECT DISTINCT tanggal AS date, report_date, CAST(isodow(report_date) AS INTEGER) AS weekday,
       CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       strftime(report_date, '%G-W%V') AS iso_week, strftime(report_date, '%Y-%m') AS month,
       strftime(report_date, '%Y-Q') || quarter(report_date) AS quarter,
       strftime(report_date, '%Y') AS year
FROM date_spellings
