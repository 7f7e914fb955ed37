-- Stored non-numeric values per extract, column and token.
SELECT source_table, column_name, token, count(*) AS n FROM (
SELECT 'acs_income_brackets' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd01 IS NULL OR NOT regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd01 IS NULL OR NOT regexp_full_match(hd02_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd02 IS NULL OR NOT regexp_full_match(hd01_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd02 IS NULL OR NOT regexp_full_match(hd02_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd03 IS NULL OR NOT regexp_full_match(hd01_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd03 IS NULL OR NOT regexp_full_match(hd02_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd04' AS column_name, hd01_vd04 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd04 IS NULL OR NOT regexp_full_match(hd01_vd04, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd04' AS column_name, hd02_vd04 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd04 IS NULL OR NOT regexp_full_match(hd02_vd04, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd05' AS column_name, hd01_vd05 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd05 IS NULL OR NOT regexp_full_match(hd01_vd05, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd05' AS column_name, hd02_vd05 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd05 IS NULL OR NOT regexp_full_match(hd02_vd05, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd06' AS column_name, hd01_vd06 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd06 IS NULL OR NOT regexp_full_match(hd01_vd06, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd06' AS column_name, hd02_vd06 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd06 IS NULL OR NOT regexp_full_match(hd02_vd06, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd07' AS column_name, hd01_vd07 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd07 IS NULL OR NOT regexp_full_match(hd01_vd07, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd07' AS column_name, hd02_vd07 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd07 IS NULL OR NOT regexp_full_match(hd02_vd07, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd08' AS column_name, hd01_vd08 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd08 IS NULL OR NOT regexp_full_match(hd01_vd08, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd08' AS column_name, hd02_vd08 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd08 IS NULL OR NOT regexp_full_match(hd02_vd08, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd09' AS column_name, hd01_vd09 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd09 IS NULL OR NOT regexp_full_match(hd01_vd09, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd09' AS column_name, hd02_vd09 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd09 IS NULL OR NOT regexp_full_match(hd02_vd09, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd10' AS column_name, hd01_vd10 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd10 IS NULL OR NOT regexp_full_match(hd01_vd10, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd10' AS column_name, hd02_vd10 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd10 IS NULL OR NOT regexp_full_match(hd02_vd10, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd11' AS column_name, hd01_vd11 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd11 IS NULL OR NOT regexp_full_match(hd01_vd11, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd11' AS column_name, hd02_vd11 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd11 IS NULL OR NOT regexp_full_match(hd02_vd11, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd12' AS column_name, hd01_vd12 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd12 IS NULL OR NOT regexp_full_match(hd01_vd12, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd12' AS column_name, hd02_vd12 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd12 IS NULL OR NOT regexp_full_match(hd02_vd12, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd13' AS column_name, hd01_vd13 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd13 IS NULL OR NOT regexp_full_match(hd01_vd13, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd13' AS column_name, hd02_vd13 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd13 IS NULL OR NOT regexp_full_match(hd02_vd13, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd14' AS column_name, hd01_vd14 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd14 IS NULL OR NOT regexp_full_match(hd01_vd14, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd14' AS column_name, hd02_vd14 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd14 IS NULL OR NOT regexp_full_match(hd02_vd14, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd15' AS column_name, hd01_vd15 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd15 IS NULL OR NOT regexp_full_match(hd01_vd15, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd15' AS column_name, hd02_vd15 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd15 IS NULL OR NOT regexp_full_match(hd02_vd15, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd16' AS column_name, hd01_vd16 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd16 IS NULL OR NOT regexp_full_match(hd01_vd16, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd16' AS column_name, hd02_vd16 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd16 IS NULL OR NOT regexp_full_match(hd02_vd16, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd17' AS column_name, hd01_vd17 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd01_vd17 IS NULL OR NOT regexp_full_match(hd01_vd17, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd17' AS column_name, hd02_vd17 AS token FROM acs_income_brackets WHERE geo_id2 <> 'Id2' AND (hd02_vd17 IS NULL OR NOT regexp_full_match(hd02_vd17, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_income' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS token FROM acs_median_income WHERE geo_id2 <> 'Id2' AND (hd01_vd01 IS NULL OR NOT regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_income' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS token FROM acs_median_income WHERE geo_id2 <> 'Id2' AND (hd02_vd01 IS NULL OR NOT regexp_full_match(hd02_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS token FROM acs_median_age WHERE geo_id2 <> 'Id2' AND (hd01_vd01 IS NULL OR NOT regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS token FROM acs_median_age WHERE geo_id2 <> 'Id2' AND (hd02_vd01 IS NULL OR NOT regexp_full_match(hd02_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS token FROM acs_median_age WHERE geo_id2 <> 'Id2' AND (hd01_vd02 IS NULL OR NOT regexp_full_match(hd01_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS token FROM acs_median_age WHERE geo_id2 <> 'Id2' AND (hd02_vd02 IS NULL OR NOT regexp_full_match(hd02_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS token FROM acs_median_age WHERE geo_id2 <> 'Id2' AND (hd01_vd03 IS NULL OR NOT regexp_full_match(hd01_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS token FROM acs_median_age WHERE geo_id2 <> 'Id2' AND (hd02_vd03 IS NULL OR NOT regexp_full_match(hd02_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd01 IS NULL OR NOT regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd01 IS NULL OR NOT regexp_full_match(hd02_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd02 IS NULL OR NOT regexp_full_match(hd01_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd02 IS NULL OR NOT regexp_full_match(hd02_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd03 IS NULL OR NOT regexp_full_match(hd01_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd03 IS NULL OR NOT regexp_full_match(hd02_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd04' AS column_name, hd01_vd04 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd04 IS NULL OR NOT regexp_full_match(hd01_vd04, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd04' AS column_name, hd02_vd04 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd04 IS NULL OR NOT regexp_full_match(hd02_vd04, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd05' AS column_name, hd01_vd05 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd05 IS NULL OR NOT regexp_full_match(hd01_vd05, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd05' AS column_name, hd02_vd05 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd05 IS NULL OR NOT regexp_full_match(hd02_vd05, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd06' AS column_name, hd01_vd06 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd06 IS NULL OR NOT regexp_full_match(hd01_vd06, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd06' AS column_name, hd02_vd06 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd06 IS NULL OR NOT regexp_full_match(hd02_vd06, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd07' AS column_name, hd01_vd07 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd07 IS NULL OR NOT regexp_full_match(hd01_vd07, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd07' AS column_name, hd02_vd07 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd07 IS NULL OR NOT regexp_full_match(hd02_vd07, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd08' AS column_name, hd01_vd08 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd08 IS NULL OR NOT regexp_full_match(hd01_vd08, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd08' AS column_name, hd02_vd08 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd08 IS NULL OR NOT regexp_full_match(hd02_vd08, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd09' AS column_name, hd01_vd09 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd09 IS NULL OR NOT regexp_full_match(hd01_vd09, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd09' AS column_name, hd02_vd09 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd09 IS NULL OR NOT regexp_full_match(hd02_vd09, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd10' AS column_name, hd01_vd10 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd01_vd10 IS NULL OR NOT regexp_full_match(hd01_vd10, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd10' AS column_name, hd02_vd10 AS token FROM acs_race WHERE geo_id2 <> 'Id2' AND (hd02_vd10 IS NULL OR NOT regexp_full_match(hd02_vd10, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS token FROM acs_ethnicity WHERE geo_id2 <> 'Id2' AND (hd01_vd01 IS NULL OR NOT regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS token FROM acs_ethnicity WHERE geo_id2 <> 'Id2' AND (hd02_vd01 IS NULL OR NOT regexp_full_match(hd02_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS token FROM acs_ethnicity WHERE geo_id2 <> 'Id2' AND (hd01_vd02 IS NULL OR NOT regexp_full_match(hd01_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS token FROM acs_ethnicity WHERE geo_id2 <> 'Id2' AND (hd02_vd02 IS NULL OR NOT regexp_full_match(hd02_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS token FROM acs_ethnicity WHERE geo_id2 <> 'Id2' AND (hd01_vd03 IS NULL OR NOT regexp_full_match(hd01_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS token FROM acs_ethnicity WHERE geo_id2 <> 'Id2' AND (hd02_vd03 IS NULL OR NOT regexp_full_match(hd02_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd01 IS NULL OR NOT regexp_full_match(hd01_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd01 IS NULL OR NOT regexp_full_match(hd02_vd01, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd02 IS NULL OR NOT regexp_full_match(hd01_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd02 IS NULL OR NOT regexp_full_match(hd02_vd02, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd03 IS NULL OR NOT regexp_full_match(hd01_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd03 IS NULL OR NOT regexp_full_match(hd02_vd03, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd04' AS column_name, hd01_vd04 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd04 IS NULL OR NOT regexp_full_match(hd01_vd04, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd04' AS column_name, hd02_vd04 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd04 IS NULL OR NOT regexp_full_match(hd02_vd04, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd05' AS column_name, hd01_vd05 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd05 IS NULL OR NOT regexp_full_match(hd01_vd05, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd05' AS column_name, hd02_vd05 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd05 IS NULL OR NOT regexp_full_match(hd02_vd05, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd06' AS column_name, hd01_vd06 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd06 IS NULL OR NOT regexp_full_match(hd01_vd06, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd06' AS column_name, hd02_vd06 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd06 IS NULL OR NOT regexp_full_match(hd02_vd06, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd07' AS column_name, hd01_vd07 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd07 IS NULL OR NOT regexp_full_match(hd01_vd07, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd07' AS column_name, hd02_vd07 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd07 IS NULL OR NOT regexp_full_match(hd02_vd07, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd08' AS column_name, hd01_vd08 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd08 IS NULL OR NOT regexp_full_match(hd01_vd08, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd08' AS column_name, hd02_vd08 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd08 IS NULL OR NOT regexp_full_match(hd02_vd08, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd09' AS column_name, hd01_vd09 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd09 IS NULL OR NOT regexp_full_match(hd01_vd09, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd09' AS column_name, hd02_vd09 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd09 IS NULL OR NOT regexp_full_match(hd02_vd09, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd10' AS column_name, hd01_vd10 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd10 IS NULL OR NOT regexp_full_match(hd01_vd10, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd10' AS column_name, hd02_vd10 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd10 IS NULL OR NOT regexp_full_match(hd02_vd10, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd11' AS column_name, hd01_vd11 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd11 IS NULL OR NOT regexp_full_match(hd01_vd11, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd11' AS column_name, hd02_vd11 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd11 IS NULL OR NOT regexp_full_match(hd02_vd11, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd12' AS column_name, hd01_vd12 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd12 IS NULL OR NOT regexp_full_match(hd01_vd12, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd12' AS column_name, hd02_vd12 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd12 IS NULL OR NOT regexp_full_match(hd02_vd12, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd13' AS column_name, hd01_vd13 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd13 IS NULL OR NOT regexp_full_match(hd01_vd13, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd13' AS column_name, hd02_vd13 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd13 IS NULL OR NOT regexp_full_match(hd02_vd13, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd14' AS column_name, hd01_vd14 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd14 IS NULL OR NOT regexp_full_match(hd01_vd14, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd14' AS column_name, hd02_vd14 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd14 IS NULL OR NOT regexp_full_match(hd02_vd14, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd15' AS column_name, hd01_vd15 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd15 IS NULL OR NOT regexp_full_match(hd01_vd15, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd15' AS column_name, hd02_vd15 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd15 IS NULL OR NOT regexp_full_match(hd02_vd15, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd16' AS column_name, hd01_vd16 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd16 IS NULL OR NOT regexp_full_match(hd01_vd16, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd16' AS column_name, hd02_vd16 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd16 IS NULL OR NOT regexp_full_match(hd02_vd16, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd17' AS column_name, hd01_vd17 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd17 IS NULL OR NOT regexp_full_match(hd01_vd17, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd17' AS column_name, hd02_vd17 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd17 IS NULL OR NOT regexp_full_match(hd02_vd17, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd18' AS column_name, hd01_vd18 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd18 IS NULL OR NOT regexp_full_match(hd01_vd18, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd18' AS column_name, hd02_vd18 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd18 IS NULL OR NOT regexp_full_match(hd02_vd18, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd19' AS column_name, hd01_vd19 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd19 IS NULL OR NOT regexp_full_match(hd01_vd19, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd19' AS column_name, hd02_vd19 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd19 IS NULL OR NOT regexp_full_match(hd02_vd19, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd20' AS column_name, hd01_vd20 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd20 IS NULL OR NOT regexp_full_match(hd01_vd20, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd20' AS column_name, hd02_vd20 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd20 IS NULL OR NOT regexp_full_match(hd02_vd20, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd21' AS column_name, hd01_vd21 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd21 IS NULL OR NOT regexp_full_match(hd01_vd21, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd21' AS column_name, hd02_vd21 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd21 IS NULL OR NOT regexp_full_match(hd02_vd21, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd22' AS column_name, hd01_vd22 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd22 IS NULL OR NOT regexp_full_match(hd01_vd22, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd22' AS column_name, hd02_vd22 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd22 IS NULL OR NOT regexp_full_match(hd02_vd22, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd23' AS column_name, hd01_vd23 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd23 IS NULL OR NOT regexp_full_match(hd01_vd23, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd23' AS column_name, hd02_vd23 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd23 IS NULL OR NOT regexp_full_match(hd02_vd23, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd24' AS column_name, hd01_vd24 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd24 IS NULL OR NOT regexp_full_match(hd01_vd24, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd24' AS column_name, hd02_vd24 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd24 IS NULL OR NOT regexp_full_match(hd02_vd24, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd25' AS column_name, hd01_vd25 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd25 IS NULL OR NOT regexp_full_match(hd01_vd25, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd25' AS column_name, hd02_vd25 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd25 IS NULL OR NOT regexp_full_match(hd02_vd25, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd26' AS column_name, hd01_vd26 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd26 IS NULL OR NOT regexp_full_match(hd01_vd26, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd26' AS column_name, hd02_vd26 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd26 IS NULL OR NOT regexp_full_match(hd02_vd26, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd27' AS column_name, hd01_vd27 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd27 IS NULL OR NOT regexp_full_match(hd01_vd27, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd27' AS column_name, hd02_vd27 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd27 IS NULL OR NOT regexp_full_match(hd02_vd27, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd28' AS column_name, hd01_vd28 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd28 IS NULL OR NOT regexp_full_match(hd01_vd28, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd28' AS column_name, hd02_vd28 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd28 IS NULL OR NOT regexp_full_match(hd02_vd28, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd29' AS column_name, hd01_vd29 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd29 IS NULL OR NOT regexp_full_match(hd01_vd29, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd29' AS column_name, hd02_vd29 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd29 IS NULL OR NOT regexp_full_match(hd02_vd29, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd30' AS column_name, hd01_vd30 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd30 IS NULL OR NOT regexp_full_match(hd01_vd30, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd30' AS column_name, hd02_vd30 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd30 IS NULL OR NOT regexp_full_match(hd02_vd30, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd31' AS column_name, hd01_vd31 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd31 IS NULL OR NOT regexp_full_match(hd01_vd31, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd31' AS column_name, hd02_vd31 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd31 IS NULL OR NOT regexp_full_match(hd02_vd31, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd32' AS column_name, hd01_vd32 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd32 IS NULL OR NOT regexp_full_match(hd01_vd32, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd32' AS column_name, hd02_vd32 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd32 IS NULL OR NOT regexp_full_match(hd02_vd32, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd33' AS column_name, hd01_vd33 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd33 IS NULL OR NOT regexp_full_match(hd01_vd33, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd33' AS column_name, hd02_vd33 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd33 IS NULL OR NOT regexp_full_match(hd02_vd33, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd34' AS column_name, hd01_vd34 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd34 IS NULL OR NOT regexp_full_match(hd01_vd34, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd34' AS column_name, hd02_vd34 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd34 IS NULL OR NOT regexp_full_match(hd02_vd34, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd35' AS column_name, hd01_vd35 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd35 IS NULL OR NOT regexp_full_match(hd01_vd35, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd35' AS column_name, hd02_vd35 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd35 IS NULL OR NOT regexp_full_match(hd02_vd35, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd36' AS column_name, hd01_vd36 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd36 IS NULL OR NOT regexp_full_match(hd01_vd36, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd36' AS column_name, hd02_vd36 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd36 IS NULL OR NOT regexp_full_match(hd02_vd36, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd37' AS column_name, hd01_vd37 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd37 IS NULL OR NOT regexp_full_match(hd01_vd37, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd37' AS column_name, hd02_vd37 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd37 IS NULL OR NOT regexp_full_match(hd02_vd37, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd38' AS column_name, hd01_vd38 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd38 IS NULL OR NOT regexp_full_match(hd01_vd38, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd38' AS column_name, hd02_vd38 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd38 IS NULL OR NOT regexp_full_match(hd02_vd38, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd39' AS column_name, hd01_vd39 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd39 IS NULL OR NOT regexp_full_match(hd01_vd39, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd39' AS column_name, hd02_vd39 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd39 IS NULL OR NOT regexp_full_match(hd02_vd39, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd40' AS column_name, hd01_vd40 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd40 IS NULL OR NOT regexp_full_match(hd01_vd40, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd40' AS column_name, hd02_vd40 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd40 IS NULL OR NOT regexp_full_match(hd02_vd40, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd41' AS column_name, hd01_vd41 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd41 IS NULL OR NOT regexp_full_match(hd01_vd41, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd41' AS column_name, hd02_vd41 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd41 IS NULL OR NOT regexp_full_match(hd02_vd41, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd42' AS column_name, hd01_vd42 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd42 IS NULL OR NOT regexp_full_match(hd01_vd42, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd42' AS column_name, hd02_vd42 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd42 IS NULL OR NOT regexp_full_match(hd02_vd42, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd43' AS column_name, hd01_vd43 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd43 IS NULL OR NOT regexp_full_match(hd01_vd43, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd43' AS column_name, hd02_vd43 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd43 IS NULL OR NOT regexp_full_match(hd02_vd43, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd44' AS column_name, hd01_vd44 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd44 IS NULL OR NOT regexp_full_match(hd01_vd44, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd44' AS column_name, hd02_vd44 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd44 IS NULL OR NOT regexp_full_match(hd02_vd44, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd45' AS column_name, hd01_vd45 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd45 IS NULL OR NOT regexp_full_match(hd01_vd45, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd45' AS column_name, hd02_vd45 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd45 IS NULL OR NOT regexp_full_match(hd02_vd45, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd46' AS column_name, hd01_vd46 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd46 IS NULL OR NOT regexp_full_match(hd01_vd46, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd46' AS column_name, hd02_vd46 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd46 IS NULL OR NOT regexp_full_match(hd02_vd46, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd47' AS column_name, hd01_vd47 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd47 IS NULL OR NOT regexp_full_match(hd01_vd47, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd47' AS column_name, hd02_vd47 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd47 IS NULL OR NOT regexp_full_match(hd02_vd47, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd48' AS column_name, hd01_vd48 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd48 IS NULL OR NOT regexp_full_match(hd01_vd48, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd48' AS column_name, hd02_vd48 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd48 IS NULL OR NOT regexp_full_match(hd02_vd48, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd49' AS column_name, hd01_vd49 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd01_vd49 IS NULL OR NOT regexp_full_match(hd01_vd49, '[0-9]+(\.[0-9]+)?'))
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd49' AS column_name, hd02_vd49 AS token FROM acs_sex_age WHERE geo_id2 <> 'Id2' AND (hd02_vd49 IS NULL OR NOT regexp_full_match(hd02_vd49, '[0-9]+(\.[0-9]+)?'))
) GROUP BY 1, 2, 3
