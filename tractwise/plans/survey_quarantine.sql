-- Set-aside survey rows with the first reason that applies.
SELECT * FROM (
SELECT 'acs_income_brackets' AS source_table, geo_id2, CASE WHEN NOT (coalesce(regexp_full_match(geo_id2, '[0-9]{12}'), false) AND coalesce(geo_id = '1500000US' || geo_id2, false)) THEN 'bad_key' WHEN count(*) OVER (PARTITION BY geo_id2) > 1 THEN 'conflict' WHEN NOT coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) THEN 'bad_total' END AS reason, n_copies FROM (SELECT *, count(*) AS n_copies FROM acs_income_brackets WHERE geo_id2 <> 'Id2' GROUP BY ALL)
UNION ALL SELECT 'acs_median_income' AS source_table, geo_id2, CASE WHEN NOT (coalesce(regexp_full_match(geo_id2, '[0-9]{12}'), false) AND coalesce(geo_id = '1500000US' || geo_id2, false)) THEN 'bad_key' WHEN count(*) OVER (PARTITION BY geo_id2) > 1 THEN 'conflict' WHEN NOT (coalesce(regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'), false) OR coalesce(hd01_vd01 IN ('-', '250,000+', '2,500-', 'N'), false)) THEN 'bad_total' END AS reason, n_copies FROM (SELECT *, count(*) AS n_copies FROM acs_median_income WHERE geo_id2 <> 'Id2' GROUP BY ALL)
UNION ALL SELECT 'acs_median_age' AS source_table, geo_id2, CASE WHEN NOT (coalesce(regexp_full_match(geo_id2, '[0-9]{12}'), false) AND coalesce(geo_id = '1500000US' || geo_id2, false)) THEN 'bad_key' WHEN count(*) OVER (PARTITION BY geo_id2) > 1 THEN 'conflict' WHEN NOT (coalesce(regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'), false) OR coalesce(hd01_vd01 IN ('-', '250,000+', '2,500-', 'N'), false)) THEN 'bad_total' END AS reason, n_copies FROM (SELECT *, count(*) AS n_copies FROM acs_median_age WHERE geo_id2 <> 'Id2' GROUP BY ALL)
UNION ALL SELECT 'acs_race' AS source_table, geo_id2, CASE WHEN NOT (coalesce(regexp_full_match(geo_id2, '[0-9]{12}'), false) AND coalesce(geo_id = '1500000US' || geo_id2, false)) THEN 'bad_key' WHEN count(*) OVER (PARTITION BY geo_id2) > 1 THEN 'conflict' WHEN NOT coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) THEN 'bad_total' END AS reason, n_copies FROM (SELECT *, count(*) AS n_copies FROM acs_race WHERE geo_id2 <> 'Id2' GROUP BY ALL)
UNION ALL SELECT 'acs_ethnicity' AS source_table, geo_id2, CASE WHEN NOT (coalesce(regexp_full_match(geo_id2, '[0-9]{12}'), false) AND coalesce(geo_id = '1500000US' || geo_id2, false)) THEN 'bad_key' WHEN count(*) OVER (PARTITION BY geo_id2) > 1 THEN 'conflict' WHEN NOT coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) THEN 'bad_total' END AS reason, n_copies FROM (SELECT *, count(*) AS n_copies FROM acs_ethnicity WHERE geo_id2 <> 'Id2' GROUP BY ALL)
UNION ALL SELECT 'acs_sex_age' AS source_table, geo_id2, CASE WHEN NOT (coalesce(regexp_full_match(geo_id2, '[0-9]{12}'), false) AND coalesce(geo_id = '1500000US' || geo_id2, false)) THEN 'bad_key' WHEN count(*) OVER (PARTITION BY geo_id2) > 1 THEN 'conflict' WHEN NOT coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) THEN 'bad_total' END AS reason, n_copies FROM (SELECT *, count(*) AS n_copies FROM acs_sex_age WHERE geo_id2 <> 'Id2' GROUP BY ALL)
) WHERE reason IS NOT NULL
