-- Sixteen household income bracket shares per area with more than 99 households.
WITH fine_d AS (SELECT DISTINCT * FROM acs_income_brackets WHERE geo_id2 <> 'Id2'),
fine_s AS (SELECT * FROM fine_d WHERE geo_id2 IN (SELECT geo_id2 FROM fine_d GROUP BY geo_id2 HAVING count(*) = 1)),
fine AS (SELECT geo_id2 AS blockgroup, (CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END) AS households,
    CAST((CASE WHEN regexp_full_match(hd01_vd02, '[0-9]+') THEN TRY_CAST(hd01_vd02 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_lt_10k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd03, '[0-9]+') THEN TRY_CAST(hd01_vd03 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_10_14k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd04, '[0-9]+') THEN TRY_CAST(hd01_vd04 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_15_19k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd05, '[0-9]+') THEN TRY_CAST(hd01_vd05 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_20_24k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd06, '[0-9]+') THEN TRY_CAST(hd01_vd06 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_25_29k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd07, '[0-9]+') THEN TRY_CAST(hd01_vd07 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_30_34k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd08, '[0-9]+') THEN TRY_CAST(hd01_vd08 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_35_39k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd09, '[0-9]+') THEN TRY_CAST(hd01_vd09 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_40_44k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd10, '[0-9]+') THEN TRY_CAST(hd01_vd10 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_45_49k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd11, '[0-9]+') THEN TRY_CAST(hd01_vd11 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_50_59k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd12, '[0-9]+') THEN TRY_CAST(hd01_vd12 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_60_74k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd13, '[0-9]+') THEN TRY_CAST(hd01_vd13 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_75_99k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd14, '[0-9]+') THEN TRY_CAST(hd01_vd14 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_100_124k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd15, '[0-9]+') THEN TRY_CAST(hd01_vd15 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_125_149k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd16, '[0-9]+') THEN TRY_CAST(hd01_vd16 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_150_199k_p,
    CAST((CASE WHEN regexp_full_match(hd01_vd17, '[0-9]+') THEN TRY_CAST(hd01_vd17 AS BIGINT) END) AS DOUBLE) / NULLIF((CASE WHEN regexp_full_match(hd01_vd01, '[0-9]+') THEN TRY_CAST(hd01_vd01 AS BIGINT) END), 0) AS inc_200k_plus_p
  FROM fine_s WHERE coalesce(regexp_full_match(hd01_vd01, '[0-9]+'), false) AND TRY_CAST(hd01_vd01 AS BIGINT) > 99 AND (hd01_vd02 IS NULL OR regexp_full_match(hd01_vd02, '[0-9]+')) AND (hd01_vd03 IS NULL OR regexp_full_match(hd01_vd03, '[0-9]+')) AND (hd01_vd04 IS NULL OR regexp_full_match(hd01_vd04, '[0-9]+')) AND (hd01_vd05 IS NULL OR regexp_full_match(hd01_vd05, '[0-9]+')) AND (hd01_vd06 IS NULL OR regexp_full_match(hd01_vd06, '[0-9]+')) AND (hd01_vd07 IS NULL OR regexp_full_match(hd01_vd07, '[0-9]+')) AND (hd01_vd08 IS NULL OR regexp_full_match(hd01_vd08, '[0-9]+')) AND (hd01_vd09 IS NULL OR regexp_full_match(hd01_vd09, '[0-9]+')) AND (hd01_vd10 IS NULL OR regexp_full_match(hd01_vd10, '[0-9]+')) AND (hd01_vd11 IS NULL OR regexp_full_match(hd01_vd11, '[0-9]+')) AND (hd01_vd12 IS NULL OR regexp_full_match(hd01_vd12, '[0-9]+')) AND (hd01_vd13 IS NULL OR regexp_full_match(hd01_vd13, '[0-9]+')) AND (hd01_vd14 IS NULL OR regexp_full_match(hd01_vd14, '[0-9]+')) AND (hd01_vd15 IS NULL OR regexp_full_match(hd01_vd15, '[0-9]+')) AND (hd01_vd16 IS NULL OR regexp_full_match(hd01_vd16, '[0-9]+')) AND (hd01_vd17 IS NULL OR regexp_full_match(hd01_vd17, '[0-9]+')))
SELECT * FROM fine
