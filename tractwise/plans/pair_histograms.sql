-- Histograms and pairwise joint counts of the income and tier summary.
WITH cw_ok AS (SELECT response_id, county, page_no, fetched_at, body FROM crosswalk_responses
  WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY'),
cw_latest AS (SELECT * FROM cw_ok QUALIFY row_number() OVER (PARTITION BY county, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
cw_raw AS (SELECT unnest(from_json(json_extract(body, '$.rows'), '[{"tract":"BIGINT","blockgroup":"BIGINT"}]'), recursive := true) FROM cw_latest),
cw AS (SELECT printf('%011d', tract) AS tract, printf('%012d', blockgroup) AS blockgroup FROM cw_raw),
rec AS (SELECT cw.tract, cw.blockgroup, sh.shape_part, sh.aland, sh.awater, tt.pcat_all, tt.pcat_10x1
  FROM cw JOIN tract_shapes sh ON sh.geoid = cw.tract
  JOIN (SELECT printf('%011d', tractcode) AS tract, pcat_all, pcat_10x1 FROM tract_tiers) tt ON tt.tract = cw.tract),
mi_d AS (SELECT DISTINCT * FROM acs_median_income WHERE geo_id2 <> 'Id2'),
mi_s AS (SELECT * FROM mi_d WHERE geo_id2 IN (SELECT geo_id2 FROM mi_d GROUP BY geo_id2 HAVING count(*) = 1)),
its AS (SELECT rec.blockgroup, avg(pcat_all) AS pcat_all, avg(pcat_10x1) AS pcat_10x1,
  avg((CASE WHEN hd01_vd01 = '-' THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(replace(CASE WHEN hd01_vd01 = '250,000+' THEN '250000' ELSE hd01_vd01 END, ',', ''), '[0-9]+') THEN replace(CASE WHEN hd01_vd01 = '250,000+' THEN '250000' ELSE hd01_vd01 END, ',', '') END AS DOUBLE) END)) AS income_median, avg((CASE WHEN regexp_full_match(hd02_vd01, '[0-9]+') THEN TRY_CAST(hd02_vd01 AS DOUBLE) END)) AS income_moe
  FROM rec JOIN mi_s ON mi_s.geo_id2 = rec.blockgroup GROUP BY rec.blockgroup),
b AS (SELECT
  CAST(CASE WHEN pcat_all IS NULL THEN NULL WHEN (SELECT max(pcat_all) FROM its) = (SELECT min(pcat_all) FROM its) THEN 0 WHEN pcat_all = (SELECT max(pcat_all) FROM its) THEN 9 ELSE least(9, floor(10 * (pcat_all - (SELECT min(pcat_all) FROM its)) / ((SELECT max(pcat_all) FROM its) - (SELECT min(pcat_all) FROM its)))) END AS INTEGER) AS b_pcat_all,
  CAST(CASE WHEN pcat_10x1 IS NULL THEN NULL WHEN (SELECT max(pcat_10x1) FROM its) = (SELECT min(pcat_10x1) FROM its) THEN 0 WHEN pcat_10x1 = (SELECT max(pcat_10x1) FROM its) THEN 9 ELSE least(9, floor(10 * (pcat_10x1 - (SELECT min(pcat_10x1) FROM its)) / ((SELECT max(pcat_10x1) FROM its) - (SELECT min(pcat_10x1) FROM its)))) END AS INTEGER) AS b_pcat_10x1,
  CAST(CASE WHEN income_median IS NULL THEN NULL WHEN (SELECT max(income_median) FROM its) = (SELECT min(income_median) FROM its) THEN 0 WHEN income_median = (SELECT max(income_median) FROM its) THEN 9 ELSE least(9, floor(10 * (income_median - (SELECT min(income_median) FROM its)) / ((SELECT max(income_median) FROM its) - (SELECT min(income_median) FROM its)))) END AS INTEGER) AS b_income_median,
  CAST(CASE WHEN income_moe IS NULL THEN NULL WHEN (SELECT max(income_moe) FROM its) = (SELECT min(income_moe) FROM its) THEN 0 WHEN income_moe = (SELECT max(income_moe) FROM its) THEN 9 ELSE least(9, floor(10 * (income_moe - (SELECT min(income_moe) FROM its)) / ((SELECT max(income_moe) FROM its) - (SELECT min(income_moe) FROM its)))) END AS INTEGER) AS b_income_moe
  FROM its),
p AS (SELECT 'pcat_all' AS col_x, 'pcat_all' AS col_y, b_pcat_all AS bin_x, b_pcat_all AS bin_y FROM b WHERE b_pcat_all IS NOT NULL AND b_pcat_all IS NOT NULL
UNION ALL SELECT 'pcat_all' AS col_x, 'pcat_10x1' AS col_y, b_pcat_all AS bin_x, b_pcat_10x1 AS bin_y FROM b WHERE b_pcat_all IS NOT NULL AND b_pcat_10x1 IS NOT NULL
UNION ALL SELECT 'pcat_all' AS col_x, 'income_median' AS col_y, b_pcat_all AS bin_x, b_income_median AS bin_y FROM b WHERE b_pcat_all IS NOT NULL AND b_income_median IS NOT NULL
UNION ALL SELECT 'pcat_all' AS col_x, 'income_moe' AS col_y, b_pcat_all AS bin_x, b_income_moe AS bin_y FROM b WHERE b_pcat_all IS NOT NULL AND b_income_moe IS NOT NULL
UNION ALL SELECT 'pcat_10x1' AS col_x, 'pcat_10x1' AS col_y, b_pcat_10x1 AS bin_x, b_pcat_10x1 AS bin_y FROM b WHERE b_pcat_10x1 IS NOT NULL AND b_pcat_10x1 IS NOT NULL
UNION ALL SELECT 'pcat_10x1' AS col_x, 'income_median' AS col_y, b_pcat_10x1 AS bin_x, b_income_median AS bin_y FROM b WHERE b_pcat_10x1 IS NOT NULL AND b_income_median IS NOT NULL
UNION ALL SELECT 'pcat_10x1' AS col_x, 'income_moe' AS col_y, b_pcat_10x1 AS bin_x, b_income_moe AS bin_y FROM b WHERE b_pcat_10x1 IS NOT NULL AND b_income_moe IS NOT NULL
UNION ALL SELECT 'income_median' AS col_x, 'income_median' AS col_y, b_income_median AS bin_x, b_income_median AS bin_y FROM b WHERE b_income_median IS NOT NULL AND b_income_median IS NOT NULL
UNION ALL SELECT 'income_median' AS col_x, 'income_moe' AS col_y, b_income_median AS bin_x, b_income_moe AS bin_y FROM b WHERE b_income_median IS NOT NULL AND b_income_moe IS NOT NULL
UNION ALL SELECT 'income_moe' AS col_x, 'income_moe' AS col_y, b_income_moe AS bin_x, b_income_moe AS bin_y FROM b WHERE b_income_moe IS NOT NULL AND b_income_moe IS NOT NULL)
SELECT col_x, col_y, bin_x, bin_y, count(*) AS n FROM p GROUP BY 1, 2, 3, 4
