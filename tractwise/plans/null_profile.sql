-- Type, NULL and non-NULL counts per feature column.
WITH age_d AS (SELECT DISTINCT * FROM acs_sex_age WHERE geo_id2 <> 'Id2'),
age_s AS (SELECT * FROM age_d WHERE geo_id2 IN (SELECT geo_id2 FROM age_d GROUP BY geo_id2 HAVING count(*) = 1)),
age AS (SELECT geo_id2 AS blockgroup,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd04, '[0-9]+') THEN TRY_CAST(hd01_vd04 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd05, '[0-9]+') THEN TRY_CAST(hd01_vd05 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd06, '[0-9]+') THEN TRY_CAST(hd01_vd06 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd07, '[0-9]+') THEN TRY_CAST(hd01_vd07 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS male_0_19_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd08, '[0-9]+') THEN TRY_CAST(hd01_vd08 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd09, '[0-9]+') THEN TRY_CAST(hd01_vd09 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd10, '[0-9]+') THEN TRY_CAST(hd01_vd10 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd11, '[0-9]+') THEN TRY_CAST(hd01_vd11 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS male_20_29_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd12, '[0-9]+') THEN TRY_CAST(hd01_vd12 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd13, '[0-9]+') THEN TRY_CAST(hd01_vd13 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd14, '[0-9]+') THEN TRY_CAST(hd01_vd14 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS male_30_44_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd15, '[0-9]+') THEN TRY_CAST(hd01_vd15 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd16, '[0-9]+') THEN TRY_CAST(hd01_vd16 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd17, '[0-9]+') THEN TRY_CAST(hd01_vd17 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS male_45_59_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd18, '[0-9]+') THEN TRY_CAST(hd01_vd18 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd19, '[0-9]+') THEN TRY_CAST(hd01_vd19 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd20, '[0-9]+') THEN TRY_CAST(hd01_vd20 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd21, '[0-9]+') THEN TRY_CAST(hd01_vd21 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd22, '[0-9]+') THEN TRY_CAST(hd01_vd22 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd23, '[0-9]+') THEN TRY_CAST(hd01_vd23 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd24, '[0-9]+') THEN TRY_CAST(hd01_vd24 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd25, '[0-9]+') THEN TRY_CAST(hd01_vd25 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS male_60_plus_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd27, '[0-9]+') THEN TRY_CAST(hd01_vd27 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd28, '[0-9]+') THEN TRY_CAST(hd01_vd28 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd29, '[0-9]+') THEN TRY_CAST(hd01_vd29 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd30, '[0-9]+') THEN TRY_CAST(hd01_vd30 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd31, '[0-9]+') THEN TRY_CAST(hd01_vd31 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS female_0_19_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd32, '[0-9]+') THEN TRY_CAST(hd01_vd32 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd33, '[0-9]+') THEN TRY_CAST(hd01_vd33 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd34, '[0-9]+') THEN TRY_CAST(hd01_vd34 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd35, '[0-9]+') THEN TRY_CAST(hd01_vd35 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS female_20_29_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd36, '[0-9]+') THEN TRY_CAST(hd01_vd36 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd37, '[0-9]+') THEN TRY_CAST(hd01_vd37 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd38, '[0-9]+') THEN TRY_CAST(hd01_vd38 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS female_30_44_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd39, '[0-9]+') THEN TRY_CAST(hd01_vd39 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd40, '[0-9]+') THEN TRY_CAST(hd01_vd40 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd41, '[0-9]+') THEN TRY_CAST(hd01_vd41 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS female_45_59_p,
    CAST(coalesce((CASE WHEN regexp_full_match(hd01_vd42, '[0-9]+') THEN TRY_CAST(hd01_vd42 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd43, '[0-9]+') THEN TRY_CAST(hd01_vd43 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd44, '[0-9]+') THEN TRY_CAST(hd01_vd44 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd45, '[0-9]+') THEN TRY_CAST(hd01_vd45 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd46, '[0-9]+') THEN TRY_CAST(hd01_vd46 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd47, '[0-9]+') THEN TRY_CAST(hd01_vd47 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd48, '[0-9]+') THEN TRY_CAST(hd01_vd48 AS BIGINT) END), 0) + coalesce((CASE WHEN regexp_full_match(hd01_vd49, '[0-9]+') THEN TRY_CAST(hd01_vd49 AS BIGINT) END), 0) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS female_60_plus_p
  FROM age_s WHERE coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) AND (hd01_vd03 IS NULL OR regexp_full_match(hd01_vd03, '[0-9]+')) AND (hd01_vd04 IS NULL OR regexp_full_match(hd01_vd04, '[0-9]+')) AND (hd01_vd05 IS NULL OR regexp_full_match(hd01_vd05, '[0-9]+')) AND (hd01_vd06 IS NULL OR regexp_full_match(hd01_vd06, '[0-9]+')) AND (hd01_vd07 IS NULL OR regexp_full_match(hd01_vd07, '[0-9]+')) AND (hd01_vd08 IS NULL OR regexp_full_match(hd01_vd08, '[0-9]+')) AND (hd01_vd09 IS NULL OR regexp_full_match(hd01_vd09, '[0-9]+')) AND (hd01_vd10 IS NULL OR regexp_full_match(hd01_vd10, '[0-9]+')) AND (hd01_vd11 IS NULL OR regexp_full_match(hd01_vd11, '[0-9]+')) AND (hd01_vd12 IS NULL OR regexp_full_match(hd01_vd12, '[0-9]+')) AND (hd01_vd13 IS NULL OR regexp_full_match(hd01_vd13, '[0-9]+')) AND (hd01_vd14 IS NULL OR regexp_full_match(hd01_vd14, '[0-9]+')) AND (hd01_vd15 IS NULL OR regexp_full_match(hd01_vd15, '[0-9]+')) AND (hd01_vd16 IS NULL OR regexp_full_match(hd01_vd16, '[0-9]+')) AND (hd01_vd17 IS NULL OR regexp_full_match(hd01_vd17, '[0-9]+')) AND (hd01_vd18 IS NULL OR regexp_full_match(hd01_vd18, '[0-9]+')) AND (hd01_vd19 IS NULL OR regexp_full_match(hd01_vd19, '[0-9]+')) AND (hd01_vd20 IS NULL OR regexp_full_match(hd01_vd20, '[0-9]+')) AND (hd01_vd21 IS NULL OR regexp_full_match(hd01_vd21, '[0-9]+')) AND (hd01_vd22 IS NULL OR regexp_full_match(hd01_vd22, '[0-9]+')) AND (hd01_vd23 IS NULL OR regexp_full_match(hd01_vd23, '[0-9]+')) AND (hd01_vd24 IS NULL OR regexp_full_match(hd01_vd24, '[0-9]+')) AND (hd01_vd25 IS NULL OR regexp_full_match(hd01_vd25, '[0-9]+')) AND (hd01_vd27 IS NULL OR regexp_full_match(hd01_vd27, '[0-9]+')) AND (hd01_vd28 IS NULL OR regexp_full_match(hd01_vd28, '[0-9]+')) AND (hd01_vd29 IS NULL OR regexp_full_match(hd01_vd29, '[0-9]+')) AND (hd01_vd30 IS NULL OR regexp_full_match(hd01_vd30, '[0-9]+')) AND (hd01_vd31 IS NULL OR regexp_full_match(hd01_vd31, '[0-9]+')) AND (hd01_vd32 IS NULL OR regexp_full_match(hd01_vd32, '[0-9]+')) AND (hd01_vd33 IS NULL OR regexp_full_match(hd01_vd33, '[0-9]+')) AND (hd01_vd34 IS NULL OR regexp_full_match(hd01_vd34, '[0-9]+')) AND (hd01_vd35 IS NULL OR regexp_full_match(hd01_vd35, '[0-9]+')) AND (hd01_vd36 IS NULL OR regexp_full_match(hd01_vd36, '[0-9]+')) AND (hd01_vd37 IS NULL OR regexp_full_match(hd01_vd37, '[0-9]+')) AND (hd01_vd38 IS NULL OR regexp_full_match(hd01_vd38, '[0-9]+')) AND (hd01_vd39 IS NULL OR regexp_full_match(hd01_vd39, '[0-9]+')) AND (hd01_vd40 IS NULL OR regexp_full_match(hd01_vd40, '[0-9]+')) AND (hd01_vd41 IS NULL OR regexp_full_match(hd01_vd41, '[0-9]+')) AND (hd01_vd42 IS NULL OR regexp_full_match(hd01_vd42, '[0-9]+')) AND (hd01_vd43 IS NULL OR regexp_full_match(hd01_vd43, '[0-9]+')) AND (hd01_vd44 IS NULL OR regexp_full_match(hd01_vd44, '[0-9]+')) AND (hd01_vd45 IS NULL OR regexp_full_match(hd01_vd45, '[0-9]+')) AND (hd01_vd46 IS NULL OR regexp_full_match(hd01_vd46, '[0-9]+')) AND (hd01_vd47 IS NULL OR regexp_full_match(hd01_vd47, '[0-9]+')) AND (hd01_vd48 IS NULL OR regexp_full_match(hd01_vd48, '[0-9]+')) AND (hd01_vd49 IS NULL OR regexp_full_match(hd01_vd49, '[0-9]+'))),
race_d AS (SELECT DISTINCT * FROM acs_race WHERE geo_id2 <> 'Id2'),
race_s AS (SELECT * FROM race_d WHERE geo_id2 IN (SELECT geo_id2 FROM race_d GROUP BY geo_id2 HAVING count(*) = 1)),
race AS (SELECT geo_id2 AS blockgroup, (CASE WHEN regexp_full_match(hd01_vd02, '[0-9]+') THEN TRY_CAST(hd01_vd02 AS BIGINT) END) AS white, (CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END) AS african_american, (CASE WHEN regexp_full_match(hd01_vd04, '[0-9]+') THEN TRY_CAST(hd01_vd04 AS BIGINT) END) AS native_american, (CASE WHEN regexp_full_match(hd01_vd05, '[0-9]+') THEN TRY_CAST(hd01_vd05 AS BIGINT) END) AS asian, (CASE WHEN regexp_full_match(hd01_vd06, '[0-9]+') THEN TRY_CAST(hd01_vd06 AS BIGINT) END) AS hawaiian_pac_islander, (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) AS pop_tot
  FROM race_s WHERE coalesce(regexp_full_match(hd01_vd02, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd03, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd04, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd05, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd06, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false)),
mi_d AS (SELECT DISTINCT * FROM acs_median_income WHERE geo_id2 <> 'Id2'),
mi_s AS (SELECT * FROM mi_d WHERE geo_id2 IN (SELECT geo_id2 FROM mi_d GROUP BY geo_id2 HAVING count(*) = 1)),
mi AS (SELECT geo_id2 AS blockgroup, (CASE WHEN hd01_vd01 = '250,000+' THEN CAST(250000 AS BIGINT) ELSE (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) END) AS income_median FROM mi_s WHERE (CASE WHEN hd01_vd01 = '250,000+' THEN CAST(250000 AS BIGINT) ELSE (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) END) IS NOT NULL),
inc_d AS (SELECT DISTINCT * FROM acs_income_brackets WHERE geo_id2 <> 'Id2'),
inc_s AS (SELECT * FROM inc_d WHERE geo_id2 IN (SELECT geo_id2 FROM inc_d GROUP BY geo_id2 HAVING count(*) = 1)),
inc AS (SELECT geo_id2 AS blockgroup,
    CAST((CASE WHEN regexp_full_match(hd01_vd02, '[0-9]+') THEN TRY_CAST(hd01_vd02 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd04, '[0-9]+') THEN TRY_CAST(hd01_vd04 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS income_0_19k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd05, '[0-9]+') THEN TRY_CAST(hd01_vd05 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS income_20_24k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd06, '[0-9]+') THEN TRY_CAST(hd01_vd06 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd07, '[0-9]+') THEN TRY_CAST(hd01_vd07 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd08, '[0-9]+') THEN TRY_CAST(hd01_vd08 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS income_25_39k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd09, '[0-9]+') THEN TRY_CAST(hd01_vd09 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd10, '[0-9]+') THEN TRY_CAST(hd01_vd10 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd11, '[0-9]+') THEN TRY_CAST(hd01_vd11 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS income_40_59k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd12, '[0-9]+') THEN TRY_CAST(hd01_vd12 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd13, '[0-9]+') THEN TRY_CAST(hd01_vd13 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd14, '[0-9]+') THEN TRY_CAST(hd01_vd14 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd15, '[0-9]+') THEN TRY_CAST(hd01_vd15 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd16, '[0-9]+') THEN TRY_CAST(hd01_vd16 AS BIGINT) END) + (CASE WHEN regexp_full_match(hd01_vd17, '[0-9]+') THEN TRY_CAST(hd01_vd17 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS income_60k_plus_p
  FROM inc_s WHERE coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) AND TRY_CAST(hd01_vd01 AS BIGINT) > 99 AND (hd01_vd02 IS NULL OR regexp_full_match(hd01_vd02, '[0-9]+')) AND (hd01_vd03 IS NULL OR regexp_full_match(hd01_vd03, '[0-9]+')) AND (hd01_vd04 IS NULL OR regexp_full_match(hd01_vd04, '[0-9]+')) AND (hd01_vd05 IS NULL OR regexp_full_match(hd01_vd05, '[0-9]+')) AND (hd01_vd06 IS NULL OR regexp_full_match(hd01_vd06, '[0-9]+')) AND (hd01_vd07 IS NULL OR regexp_full_match(hd01_vd07, '[0-9]+')) AND (hd01_vd08 IS NULL OR regexp_full_match(hd01_vd08, '[0-9]+')) AND (hd01_vd09 IS NULL OR regexp_full_match(hd01_vd09, '[0-9]+')) AND (hd01_vd10 IS NULL OR regexp_full_match(hd01_vd10, '[0-9]+')) AND (hd01_vd11 IS NULL OR regexp_full_match(hd01_vd11, '[0-9]+')) AND (hd01_vd12 IS NULL OR regexp_full_match(hd01_vd12, '[0-9]+')) AND (hd01_vd13 IS NULL OR regexp_full_match(hd01_vd13, '[0-9]+')) AND (hd01_vd14 IS NULL OR regexp_full_match(hd01_vd14, '[0-9]+')) AND (hd01_vd15 IS NULL OR regexp_full_match(hd01_vd15, '[0-9]+')) AND (hd01_vd16 IS NULL OR regexp_full_match(hd01_vd16, '[0-9]+')) AND (hd01_vd17 IS NULL OR regexp_full_match(hd01_vd17, '[0-9]+'))),
eth_d AS (SELECT DISTINCT * FROM acs_ethnicity WHERE geo_id2 <> 'Id2'),
eth_s AS (SELECT * FROM eth_d WHERE geo_id2 IN (SELECT geo_id2 FROM eth_d GROUP BY geo_id2 HAVING count(*) = 1)),
eth AS (SELECT geo_id2 AS blockgroup, (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) AS pop_tot, (CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END) AS hispanic_latino FROM eth_s WHERE coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) AND coalesce(regexp_full_match(hd01_vd03, '[0-9]+'), false)),
demo AS (SELECT age.blockgroup, male_0_19_p, male_20_29_p, male_30_44_p, male_45_59_p, male_60_plus_p, female_0_19_p, female_20_29_p, female_30_44_p, female_45_59_p, female_60_plus_p, white, african_american, native_american, asian, hawaiian_pac_islander, race.pop_tot, income_median, income_0_19k_p, income_20_24k_p, income_25_39k_p, income_40_59k_p, income_60k_plus_p, hispanic_latino
  FROM age JOIN race USING (blockgroup) JOIN mi USING (blockgroup) JOIN inc USING (blockgroup)
  JOIN eth ON eth.blockgroup = age.blockgroup AND eth.pop_tot = race.pop_tot),
cw_ok AS (SELECT response_id, county, page_no, fetched_at, body FROM crosswalk_responses
  WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY'),
cw_latest AS (SELECT * FROM cw_ok QUALIFY row_number() OVER (PARTITION BY county, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
cw_raw AS (SELECT unnest(from_json(json_extract(body, '$.rows'), '[{"tract":"BIGINT","blockgroup":"BIGINT"}]'), recursive := true) FROM cw_latest),
cw AS (SELECT printf('%011d', tract) AS tract, printf('%012d', blockgroup) AS blockgroup FROM cw_raw),
rec AS (SELECT cw.tract, cw.blockgroup, sh.shape_part, sh.aland, sh.awater, tt.pcat_all, tt.pcat_10x1
  FROM cw JOIN tract_shapes sh ON sh.geoid = cw.tract
  JOIN (SELECT printf('%011d', tractcode) AS tract, pcat_all, pcat_10x1 FROM tract_tiers) tt ON tt.tract = cw.tract),
roll AS (SELECT blockgroup, avg(pcat_all) AS pcat_all_mean, avg(pcat_10x1) AS pcat_10x1_mean,
  CAST(median(pcat_all) AS DOUBLE) AS pcat_all_median, CAST(median(pcat_10x1) AS DOUBLE) AS pcat_10x1_median
  FROM rec GROUP BY blockgroup),
atj AS (SELECT blockgroup, male_0_19_p, male_20_29_p, male_30_44_p, male_45_59_p, male_60_plus_p, female_0_19_p, female_20_29_p, female_30_44_p, female_45_59_p, female_60_plus_p, pop_tot, income_median, income_0_19k_p, income_20_24k_p, income_25_39k_p, income_40_59k_p, income_60k_plus_p, hispanic_latino, white_p, african_american_p, native_american_p, asian_p, hawaiian_pac_islander_p, hispanic_latino_p, pcat_all_mean, pcat_10x1_mean, pcat_all_median, pcat_10x1_median
  FROM (SELECT *, CAST(white AS DOUBLE) / NULLIF(pop_tot, 0) AS white_p, CAST(african_american AS DOUBLE) / NULLIF(pop_tot, 0) AS african_american_p, CAST(native_american AS DOUBLE) / NULLIF(pop_tot, 0) AS native_american_p, CAST(asian AS DOUBLE) / NULLIF(pop_tot, 0) AS asian_p, CAST(hawaiian_pac_islander AS DOUBLE) / NULLIF(pop_tot, 0) AS hawaiian_pac_islander_p, CAST(hispanic_latino AS DOUBLE) / NULLIF(pop_tot, 0) AS hispanic_latino_p FROM demo) dm
  JOIN roll USING (blockgroup)),
f AS (SELECT blockgroup, male_0_19_p, male_20_29_p, male_30_44_p, male_45_59_p, male_60_plus_p, female_0_19_p, female_20_29_p, female_30_44_p, female_45_59_p, female_60_plus_p, pop_tot, income_median, income_0_19k_p, income_20_24k_p, income_25_39k_p, income_40_59k_p, income_60k_plus_p, white_p, african_american_p, native_american_p, asian_p, hawaiian_pac_islander_p, hispanic_latino_p, pcat_10x1_mean, pcat_10x1_median FROM atj)
SELECT 'blockgroup' AS column_name, 'string' AS data_type, count(*) - count(blockgroup) AS n_null, count(blockgroup) AS n_non_null FROM f
UNION ALL SELECT 'male_0_19_p' AS column_name, 'double' AS data_type, count(*) - count(male_0_19_p) AS n_null, count(male_0_19_p) AS n_non_null FROM f
UNION ALL SELECT 'male_20_29_p' AS column_name, 'double' AS data_type, count(*) - count(male_20_29_p) AS n_null, count(male_20_29_p) AS n_non_null FROM f
UNION ALL SELECT 'male_30_44_p' AS column_name, 'double' AS data_type, count(*) - count(male_30_44_p) AS n_null, count(male_30_44_p) AS n_non_null FROM f
UNION ALL SELECT 'male_45_59_p' AS column_name, 'double' AS data_type, count(*) - count(male_45_59_p) AS n_null, count(male_45_59_p) AS n_non_null FROM f
UNION ALL SELECT 'male_60_plus_p' AS column_name, 'double' AS data_type, count(*) - count(male_60_plus_p) AS n_null, count(male_60_plus_p) AS n_non_null FROM f
UNION ALL SELECT 'female_0_19_p' AS column_name, 'double' AS data_type, count(*) - count(female_0_19_p) AS n_null, count(female_0_19_p) AS n_non_null FROM f
UNION ALL SELECT 'female_20_29_p' AS column_name, 'double' AS data_type, count(*) - count(female_20_29_p) AS n_null, count(female_20_29_p) AS n_non_null FROM f
UNION ALL SELECT 'female_30_44_p' AS column_name, 'double' AS data_type, count(*) - count(female_30_44_p) AS n_null, count(female_30_44_p) AS n_non_null FROM f
UNION ALL SELECT 'female_45_59_p' AS column_name, 'double' AS data_type, count(*) - count(female_45_59_p) AS n_null, count(female_45_59_p) AS n_non_null FROM f
UNION ALL SELECT 'female_60_plus_p' AS column_name, 'double' AS data_type, count(*) - count(female_60_plus_p) AS n_null, count(female_60_plus_p) AS n_non_null FROM f
UNION ALL SELECT 'pop_tot' AS column_name, 'bigint' AS data_type, count(*) - count(pop_tot) AS n_null, count(pop_tot) AS n_non_null FROM f
UNION ALL SELECT 'income_median' AS column_name, 'bigint' AS data_type, count(*) - count(income_median) AS n_null, count(income_median) AS n_non_null FROM f
UNION ALL SELECT 'income_0_19k_p' AS column_name, 'double' AS data_type, count(*) - count(income_0_19k_p) AS n_null, count(income_0_19k_p) AS n_non_null FROM f
UNION ALL SELECT 'income_20_24k_p' AS column_name, 'double' AS data_type, count(*) - count(income_20_24k_p) AS n_null, count(income_20_24k_p) AS n_non_null FROM f
UNION ALL SELECT 'income_25_39k_p' AS column_name, 'double' AS data_type, count(*) - count(income_25_39k_p) AS n_null, count(income_25_39k_p) AS n_non_null FROM f
UNION ALL SELECT 'income_40_59k_p' AS column_name, 'double' AS data_type, count(*) - count(income_40_59k_p) AS n_null, count(income_40_59k_p) AS n_non_null FROM f
UNION ALL SELECT 'income_60k_plus_p' AS column_name, 'double' AS data_type, count(*) - count(income_60k_plus_p) AS n_null, count(income_60k_plus_p) AS n_non_null FROM f
UNION ALL SELECT 'white_p' AS column_name, 'double' AS data_type, count(*) - count(white_p) AS n_null, count(white_p) AS n_non_null FROM f
UNION ALL SELECT 'african_american_p' AS column_name, 'double' AS data_type, count(*) - count(african_american_p) AS n_null, count(african_american_p) AS n_non_null FROM f
UNION ALL SELECT 'native_american_p' AS column_name, 'double' AS data_type, count(*) - count(native_american_p) AS n_null, count(native_american_p) AS n_non_null FROM f
UNION ALL SELECT 'asian_p' AS column_name, 'double' AS data_type, count(*) - count(asian_p) AS n_null, count(asian_p) AS n_non_null FROM f
UNION ALL SELECT 'hawaiian_pac_islander_p' AS column_name, 'double' AS data_type, count(*) - count(hawaiian_pac_islander_p) AS n_null, count(hawaiian_pac_islander_p) AS n_non_null FROM f
UNION ALL SELECT 'hispanic_latino_p' AS column_name, 'double' AS data_type, count(*) - count(hispanic_latino_p) AS n_null, count(hispanic_latino_p) AS n_non_null FROM f
UNION ALL SELECT 'pcat_10x1_mean' AS column_name, 'double' AS data_type, count(*) - count(pcat_10x1_mean) AS n_null, count(pcat_10x1_mean) AS n_non_null FROM f
UNION ALL SELECT 'pcat_10x1_median' AS column_name, 'double' AS data_type, count(*) - count(pcat_10x1_median) AS n_null, count(pcat_10x1_median) AS n_non_null FROM f
