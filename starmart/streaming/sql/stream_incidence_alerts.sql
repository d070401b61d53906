SELECT district_id, week_start, cases, incidence FROM district_weeks WHERE incidence >= 100
