-- Ten sex-by-age shares of the total population per area.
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
  FROM age_s WHERE coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) AND (hd01_vd03 IS NULL OR regexp_full_match(hd01_vd03, '[0-9]+')) AND (hd01_vd04 IS NULL OR regexp_full_match(hd01_vd04, '[0-9]+')) AND (hd01_vd05 IS NULL OR regexp_full_match(hd01_vd05, '[0-9]+')) AND (hd01_vd06 IS NULL OR regexp_full_match(hd01_vd06, '[0-9]+')) AND (hd01_vd07 IS NULL OR regexp_full_match(hd01_vd07, '[0-9]+')) AND (hd01_vd08 IS NULL OR regexp_full_match(hd01_vd08, '[0-9]+')) AND (hd01_vd09 IS NULL OR regexp_full_match(hd01_vd09, '[0-9]+')) AND (hd01_vd10 IS NULL OR regexp_full_match(hd01_vd10, '[0-9]+')) AND (hd01_vd11 IS NULL OR regexp_full_match(hd01_vd11, '[0-9]+')) AND (hd01_vd12 IS NULL OR regexp_full_match(hd01_vd12, '[0-9]+')) AND (hd01_vd13 IS NULL OR regexp_full_match(hd01_vd13, '[0-9]+')) AND (hd01_vd14 IS NULL OR regexp_full_match(hd01_vd14, '[0-9]+')) AND (hd01_vd15 IS NULL OR regexp_full_match(hd01_vd15, '[0-9]+')) AND (hd01_vd16 IS NULL OR regexp_full_match(hd01_vd16, '[0-9]+')) AND (hd01_vd17 IS NULL OR regexp_full_match(hd01_vd17, '[0-9]+')) AND (hd01_vd18 IS NULL OR regexp_full_match(hd01_vd18, '[0-9]+')) AND (hd01_vd19 IS NULL OR regexp_full_match(hd01_vd19, '[0-9]+')) AND (hd01_vd20 IS NULL OR regexp_full_match(hd01_vd20, '[0-9]+')) AND (hd01_vd21 IS NULL OR regexp_full_match(hd01_vd21, '[0-9]+')) AND (hd01_vd22 IS NULL OR regexp_full_match(hd01_vd22, '[0-9]+')) AND (hd01_vd23 IS NULL OR regexp_full_match(hd01_vd23, '[0-9]+')) AND (hd01_vd24 IS NULL OR regexp_full_match(hd01_vd24, '[0-9]+')) AND (hd01_vd25 IS NULL OR regexp_full_match(hd01_vd25, '[0-9]+')) AND (hd01_vd27 IS NULL OR regexp_full_match(hd01_vd27, '[0-9]+')) AND (hd01_vd28 IS NULL OR regexp_full_match(hd01_vd28, '[0-9]+')) AND (hd01_vd29 IS NULL OR regexp_full_match(hd01_vd29, '[0-9]+')) AND (hd01_vd30 IS NULL OR regexp_full_match(hd01_vd30, '[0-9]+')) AND (hd01_vd31 IS NULL OR regexp_full_match(hd01_vd31, '[0-9]+')) AND (hd01_vd32 IS NULL OR regexp_full_match(hd01_vd32, '[0-9]+')) AND (hd01_vd33 IS NULL OR regexp_full_match(hd01_vd33, '[0-9]+')) AND (hd01_vd34 IS NULL OR regexp_full_match(hd01_vd34, '[0-9]+')) AND (hd01_vd35 IS NULL OR regexp_full_match(hd01_vd35, '[0-9]+')) AND (hd01_vd36 IS NULL OR regexp_full_match(hd01_vd36, '[0-9]+')) AND (hd01_vd37 IS NULL OR regexp_full_match(hd01_vd37, '[0-9]+')) AND (hd01_vd38 IS NULL OR regexp_full_match(hd01_vd38, '[0-9]+')) AND (hd01_vd39 IS NULL OR regexp_full_match(hd01_vd39, '[0-9]+')) AND (hd01_vd40 IS NULL OR regexp_full_match(hd01_vd40, '[0-9]+')) AND (hd01_vd41 IS NULL OR regexp_full_match(hd01_vd41, '[0-9]+')) AND (hd01_vd42 IS NULL OR regexp_full_match(hd01_vd42, '[0-9]+')) AND (hd01_vd43 IS NULL OR regexp_full_match(hd01_vd43, '[0-9]+')) AND (hd01_vd44 IS NULL OR regexp_full_match(hd01_vd44, '[0-9]+')) AND (hd01_vd45 IS NULL OR regexp_full_match(hd01_vd45, '[0-9]+')) AND (hd01_vd46 IS NULL OR regexp_full_match(hd01_vd46, '[0-9]+')) AND (hd01_vd47 IS NULL OR regexp_full_match(hd01_vd47, '[0-9]+')) AND (hd01_vd48 IS NULL OR regexp_full_match(hd01_vd48, '[0-9]+')) AND (hd01_vd49 IS NULL OR regexp_full_match(hd01_vd49, '[0-9]+')))
SELECT * FROM age
