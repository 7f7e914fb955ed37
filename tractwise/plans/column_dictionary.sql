-- Column descriptions from the description rows.
SELECT DISTINCT * FROM (
SELECT 'acs_income_brackets' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd04' AS column_name, hd01_vd04 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd04' AS column_name, hd02_vd04 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd05' AS column_name, hd01_vd05 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd05' AS column_name, hd02_vd05 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd06' AS column_name, hd01_vd06 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd06' AS column_name, hd02_vd06 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd07' AS column_name, hd01_vd07 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd07' AS column_name, hd02_vd07 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd08' AS column_name, hd01_vd08 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd08' AS column_name, hd02_vd08 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd09' AS column_name, hd01_vd09 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd09' AS column_name, hd02_vd09 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd10' AS column_name, hd01_vd10 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd10' AS column_name, hd02_vd10 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd11' AS column_name, hd01_vd11 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd11' AS column_name, hd02_vd11 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd12' AS column_name, hd01_vd12 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd12' AS column_name, hd02_vd12 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd13' AS column_name, hd01_vd13 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd13' AS column_name, hd02_vd13 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd14' AS column_name, hd01_vd14 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd14' AS column_name, hd02_vd14 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd15' AS column_name, hd01_vd15 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd15' AS column_name, hd02_vd15 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd16' AS column_name, hd01_vd16 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd16' AS column_name, hd02_vd16 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd01_vd17' AS column_name, hd01_vd17 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_income_brackets' AS source_table, 'hd02_vd17' AS column_name, hd02_vd17 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_income' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_median_income WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_income' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS description FROM acs_median_income WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_median_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS description FROM acs_median_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS description FROM acs_median_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS description FROM acs_median_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS description FROM acs_median_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_median_age' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS description FROM acs_median_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd04' AS column_name, hd01_vd04 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd04' AS column_name, hd02_vd04 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd05' AS column_name, hd01_vd05 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd05' AS column_name, hd02_vd05 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd06' AS column_name, hd01_vd06 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd06' AS column_name, hd02_vd06 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd07' AS column_name, hd01_vd07 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd07' AS column_name, hd02_vd07 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd08' AS column_name, hd01_vd08 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd08' AS column_name, hd02_vd08 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd09' AS column_name, hd01_vd09 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd09' AS column_name, hd02_vd09 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd01_vd10' AS column_name, hd01_vd10 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_race' AS source_table, 'hd02_vd10' AS column_name, hd02_vd10 AS description FROM acs_race WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_ethnicity WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS description FROM acs_ethnicity WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS description FROM acs_ethnicity WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS description FROM acs_ethnicity WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS description FROM acs_ethnicity WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS description FROM acs_ethnicity WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd01' AS column_name, hd02_vd01 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd02' AS column_name, hd01_vd02 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd02' AS column_name, hd02_vd02 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd03' AS column_name, hd01_vd03 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd03' AS column_name, hd02_vd03 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd04' AS column_name, hd01_vd04 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd04' AS column_name, hd02_vd04 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd05' AS column_name, hd01_vd05 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd05' AS column_name, hd02_vd05 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd06' AS column_name, hd01_vd06 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd06' AS column_name, hd02_vd06 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd07' AS column_name, hd01_vd07 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd07' AS column_name, hd02_vd07 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd08' AS column_name, hd01_vd08 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd08' AS column_name, hd02_vd08 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd09' AS column_name, hd01_vd09 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd09' AS column_name, hd02_vd09 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd10' AS column_name, hd01_vd10 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd10' AS column_name, hd02_vd10 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd11' AS column_name, hd01_vd11 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd11' AS column_name, hd02_vd11 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd12' AS column_name, hd01_vd12 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd12' AS column_name, hd02_vd12 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd13' AS column_name, hd01_vd13 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd13' AS column_name, hd02_vd13 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd14' AS column_name, hd01_vd14 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd14' AS column_name, hd02_vd14 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd15' AS column_name, hd01_vd15 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd15' AS column_name, hd02_vd15 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd16' AS column_name, hd01_vd16 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd16' AS column_name, hd02_vd16 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd17' AS column_name, hd01_vd17 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd17' AS column_name, hd02_vd17 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd18' AS column_name, hd01_vd18 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd18' AS column_name, hd02_vd18 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd19' AS column_name, hd01_vd19 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd19' AS column_name, hd02_vd19 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd20' AS column_name, hd01_vd20 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd20' AS column_name, hd02_vd20 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd21' AS column_name, hd01_vd21 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd21' AS column_name, hd02_vd21 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd22' AS column_name, hd01_vd22 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd22' AS column_name, hd02_vd22 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd23' AS column_name, hd01_vd23 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd23' AS column_name, hd02_vd23 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd24' AS column_name, hd01_vd24 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd24' AS column_name, hd02_vd24 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd25' AS column_name, hd01_vd25 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd25' AS column_name, hd02_vd25 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd26' AS column_name, hd01_vd26 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd26' AS column_name, hd02_vd26 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd27' AS column_name, hd01_vd27 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd27' AS column_name, hd02_vd27 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd28' AS column_name, hd01_vd28 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd28' AS column_name, hd02_vd28 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd29' AS column_name, hd01_vd29 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd29' AS column_name, hd02_vd29 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd30' AS column_name, hd01_vd30 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd30' AS column_name, hd02_vd30 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd31' AS column_name, hd01_vd31 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd31' AS column_name, hd02_vd31 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd32' AS column_name, hd01_vd32 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd32' AS column_name, hd02_vd32 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd33' AS column_name, hd01_vd33 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd33' AS column_name, hd02_vd33 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd34' AS column_name, hd01_vd34 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd34' AS column_name, hd02_vd34 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd35' AS column_name, hd01_vd35 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd35' AS column_name, hd02_vd35 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd36' AS column_name, hd01_vd36 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd36' AS column_name, hd02_vd36 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd37' AS column_name, hd01_vd37 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd37' AS column_name, hd02_vd37 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd38' AS column_name, hd01_vd38 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd38' AS column_name, hd02_vd38 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd39' AS column_name, hd01_vd39 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd39' AS column_name, hd02_vd39 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd40' AS column_name, hd01_vd40 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd40' AS column_name, hd02_vd40 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd41' AS column_name, hd01_vd41 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd41' AS column_name, hd02_vd41 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd42' AS column_name, hd01_vd42 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd42' AS column_name, hd02_vd42 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd43' AS column_name, hd01_vd43 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd43' AS column_name, hd02_vd43 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd44' AS column_name, hd01_vd44 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd44' AS column_name, hd02_vd44 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd45' AS column_name, hd01_vd45 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd45' AS column_name, hd02_vd45 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd46' AS column_name, hd01_vd46 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd46' AS column_name, hd02_vd46 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd47' AS column_name, hd01_vd47 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd47' AS column_name, hd02_vd47 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd48' AS column_name, hd01_vd48 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd48' AS column_name, hd02_vd48 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd01_vd49' AS column_name, hd01_vd49 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source_table, 'hd02_vd49' AS column_name, hd02_vd49 AS description FROM acs_sex_age WHERE geo_id2 = 'Id2'
) WHERE description IS NOT NULL
