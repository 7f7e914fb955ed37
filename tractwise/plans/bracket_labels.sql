-- Short income bracket names from the description row.
WITH d AS (SELECT DISTINCT * FROM (
SELECT 'hd01_vd01' AS column_name, hd01_vd01 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd02' AS column_name, hd01_vd02 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd03' AS column_name, hd01_vd03 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd04' AS column_name, hd01_vd04 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd05' AS column_name, hd01_vd05 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd06' AS column_name, hd01_vd06 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd07' AS column_name, hd01_vd07 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd08' AS column_name, hd01_vd08 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd09' AS column_name, hd01_vd09 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd10' AS column_name, hd01_vd10 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd11' AS column_name, hd01_vd11 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd12' AS column_name, hd01_vd12 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd13' AS column_name, hd01_vd13 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd14' AS column_name, hd01_vd14 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd15' AS column_name, hd01_vd15 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd16' AS column_name, hd01_vd16 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
UNION ALL SELECT 'hd01_vd17' AS column_name, hd01_vd17 AS description FROM acs_income_brackets WHERE geo_id2 = 'Id2'
) WHERE description IS NOT NULL)
SELECT column_name, description, CASE WHEN column_name = 'hd01_vd01' THEN 'pop_tot' WHEN column_name = 'hd01_vd02' THEN 'lessthan_10k' WHEN column_name = 'hd01_vd17' THEN 'greaterthan_200k' WHEN regexp_matches(description, '\$([0-9]+),000 to \$([0-9]+)') THEN regexp_extract(description, '\$([0-9]+),000 to \$([0-9]+)', 1) || 'k-' || regexp_extract(description, '\$([0-9]+),000 to \$([0-9]+)', 2) || 'k' END AS label FROM d
