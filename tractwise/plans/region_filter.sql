-- Rows of county 61029 from the race extract.
SELECT * FROM acs_race WHERE starts_with(geo_id2, '61029')
