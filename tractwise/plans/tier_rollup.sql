-- Mean and median tiers per block group.
WITH cw_ok AS (SELECT response_id, county, page_no, fetched_at, body FROM crosswalk_responses
  WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY'),
cw_latest AS (SELECT * FROM cw_ok QUALIFY row_number() OVER (PARTITION BY county, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
cw_raw AS (SELECT unnest(from_json(json_extract(body, '$.rows'), '[{"tract":"BIGINT","blockgroup":"BIGINT"}]'), recursive := true) FROM cw_latest),
cw AS (SELECT printf('%011d', tract) AS tract, printf('%012d', blockgroup) AS blockgroup FROM cw_raw),
rec AS (SELECT cw.tract, cw.blockgroup, sh.shape_part, sh.aland, sh.awater, tt.pcat_all, tt.pcat_10x1
  FROM cw JOIN tract_shapes sh ON sh.geoid = cw.tract
  JOIN (SELECT printf('%011d', tractcode) AS tract, pcat_all, pcat_10x1 FROM tract_tiers) tt ON tt.tract = cw.tract),
roll AS (SELECT blockgroup, avg(pcat_all) AS pcat_all_mean, avg(pcat_10x1) AS pcat_10x1_mean,
  CAST(median(pcat_all) AS DOUBLE) AS pcat_all_median, CAST(median(pcat_10x1) AS DOUBLE) AS pcat_10x1_median
  FROM rec GROUP BY blockgroup)
SELECT * FROM roll
