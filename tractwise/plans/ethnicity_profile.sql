-- Total population and Hispanic or Latino count per area.
WITH eth_d AS (SELECT DISTINCT * FROM acs_ethnicity WHERE geo_id2 <> 'Id2'),
eth_s AS (SELECT * FROM eth_d WHERE geo_id2 IN (SELECT geo_id2 FROM eth_d GROUP BY geo_id2 HAVING count(*) = 1)),
eth AS (SELECT geo_id2 AS blockgroup, (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) AS pop_tot, (CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END) AS hispanic_latino FROM eth_s WHERE coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd03, '[0-9]+'), false))
SELECT * FROM eth
