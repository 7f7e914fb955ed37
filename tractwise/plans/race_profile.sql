-- Five race counts and the total population per area.
WITH race_d AS (SELECT DISTINCT * FROM acs_race WHERE geo_id2 <> 'Id2'),
race_s AS (SELECT * FROM race_d WHERE geo_id2 IN (SELECT geo_id2 FROM race_d GROUP BY geo_id2 HAVING count(*) = 1)),
race AS (SELECT geo_id2 AS blockgroup, (CASE WHEN regexp_full_match(hd01_vd02, '[0-9]+') THEN TRY_CAST(hd01_vd02 AS BIGINT) END) AS white, (CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END) AS african_american, (CASE WHEN regexp_full_match(hd01_vd04, '[0-9]+') THEN TRY_CAST(hd01_vd04 AS BIGINT) END) AS native_american, (CASE WHEN regexp_full_match(hd01_vd05, '[0-9]+') THEN TRY_CAST(hd01_vd05 AS BIGINT) END) AS asian, (CASE WHEN regexp_full_match(hd01_vd06, '[0-9]+') THEN TRY_CAST(hd01_vd06 AS BIGINT) END) AS hawaiian_pac_islander, (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) AS pop_tot
  FROM race_s WHERE coalesce(regexp_full_match(hd01_vd02, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd03, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd04, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd05, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd06, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false))
SELECT * FROM race
