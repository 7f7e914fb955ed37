-- Mean tiers, income and margin per block group.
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
  FROM rec JOIN mi_s ON mi_s.geo_id2 = rec.blockgroup GROUP BY rec.blockgroup)
SELECT * FROM its
