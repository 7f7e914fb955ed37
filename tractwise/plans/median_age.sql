-- Cleaned median age per area.
WITH ma_d AS (SELECT DISTINCT * FROM acs_median_age WHERE geo_id2 <> 'Id2'),
ma_s AS (SELECT * FROM ma_d WHERE geo_id2 IN (SELECT geo_id2 FROM ma_d GROUP BY geo_id2 HAVING count(*) = 1)),
ma AS (SELECT geo_id2 AS blockgroup, CAST(hd01_vd02 AS DOUBLE) AS age_median FROM ma_s WHERE coalesce(regexp_full_match(hd01_vd02, '[0-9]+(\.[0-9]+)?'), false))
SELECT * FROM ma
