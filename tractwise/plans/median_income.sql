-- Cleaned median household income per area.
WITH mi_d AS (SELECT DISTINCT * FROM acs_median_income WHERE geo_id2 <> 'Id2'),
mi_s AS (SELECT * FROM mi_d WHERE geo_id2 IN (SELECT geo_id2 FROM mi_d GROUP BY geo_id2 HAVING count(*) = 1)),
mi AS (SELECT geo_id2 AS blockgroup, (CASE WHEN hd01_vd01 = '250,000+' THEN CAST(250000 AS BIGINT) ELSE (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) END) AS income_median FROM mi_s WHERE (CASE WHEN hd01_vd01 = '250,000+' THEN CAST(250000 AS BIGINT) ELSE (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) END) IS NOT NULL)
SELECT * FROM mi
