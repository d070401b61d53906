SELECT * FROM office_rows WHERE problem IS NOT NULL
