-- Distinct tract and block-group pairs of the chosen crosswalk pages.
WITH cw_ok AS (SELECT response_id, county, page_no, fetched_at, body FROM crosswalk_responses
  WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY'),
cw_latest AS (SELECT * FROM cw_ok QUALIFY row_number() OVER (PARTITION BY county, page_no ORDER BY fetched_at DESC, response_id DESC) = 1),
cw_raw AS (SELECT unnest(from_json(json_extract(body, '$.rows'), '[{"tract":"BIGINT","blockgroup":"BIGINT"}]'), recursive := true) FROM cw_latest),
cw AS (SELECT printf('%011d', tract) AS tract, printf('%012d', blockgroup) AS blockgroup FROM cw_raw)
SELECT tract, blockgroup, count(*) AS n_listed FROM cw GROUP BY tract, blockgroup
