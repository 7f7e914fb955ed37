-- Per county, crosswalk block groups lacking a shape or tier row.
WITH cw_ok AS (SELECT response_id, county, page_no, fetched_at, body FROM crosswalk_responses
  WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY'),
cw_latest AS (SELECT * FROM cw_ok QUALIFY row_number() OVER (PARTITION BY county, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
cw_raw AS (SELECT unnest(from_json(json_extract(body, '$.rows'), '[{"tract":"BIGINT","blockgroup":"BIGINT"}]'), recursive := true) FROM cw_latest),
cw AS (SELECT printf('%011d', tract) AS tract, printf('%012d', blockgroup) AS blockgroup FROM cw_raw),
l AS (SELECT DISTINCT tract, blockgroup FROM cw),
sh AS (SELECT DISTINCT geoid AS tract FROM tract_shapes),
ti AS (SELECT DISTINCT printf('%011d', tractcode) AS tract FROM tract_tiers),
f AS (SELECT l.blockgroup, sh.tract IS NULL AS no_shape, ti.tract IS NULL AS no_tier FROM l LEFT JOIN sh ON sh.tract = l.tract LEFT JOIN ti ON ti.tract = l.tract)
SELECT substr(blockgroup, 1, 5) AS county, count(*) AS n_blockgroups, count(*) FILTER (WHERE no_shape) AS n_without_shape, count(*) FILTER (WHERE no_tier) AS n_without_tier, count(*) FILTER (WHERE no_shape OR no_tier) AS n_without_tier_record FROM f GROUP BY 1
