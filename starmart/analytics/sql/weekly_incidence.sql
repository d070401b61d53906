SELECT district_id, week_start, strftime(week_start, '%G-W%V') AS iso_week,
       days_reported, cases, deaths, incidence
FROM district_weeks
