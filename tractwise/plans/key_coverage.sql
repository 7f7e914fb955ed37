-- Keys per source and how many the sex-by-age extract also has.
WITH k AS (SELECT DISTINCT * FROM (
SELECT 'acs_income_brackets' AS source, geo_id2 AS key FROM acs_income_brackets WHERE geo_id2 <> 'Id2'
UNION ALL SELECT 'acs_median_income' AS source, geo_id2 AS key FROM acs_median_income WHERE geo_id2 <> 'Id2'
UNION ALL SELECT 'acs_median_age' AS source, geo_id2 AS key FROM acs_median_age WHERE geo_id2 <> 'Id2'
UNION ALL SELECT 'acs_race' AS source, geo_id2 AS key FROM acs_race WHERE geo_id2 <> 'Id2'
UNION ALL SELECT 'acs_ethnicity' AS source, geo_id2 AS key FROM acs_ethnicity WHERE geo_id2 <> 'Id2'
UNION ALL SELECT 'acs_sex_age' AS source, geo_id2 AS key FROM acs_sex_age WHERE geo_id2 <> 'Id2'
UNION ALL SELECT 'crosswalk_responses', printf('%012d', blockgroup) FROM (SELECT unnest(from_json(json_extract(body, '$.rows'), '[{"tract":"BIGINT","blockgroup":"BIGINT"}]'), recursive := true) FROM crosswalk_responses WHERE json_valid(body) AND json_type(body, '$.rows') = 'ARRAY')
UNION ALL SELECT 'area_labels', printf('%012d', blockgroup) FROM area_labels
)),
ref AS (SELECT DISTINCT geo_id2 AS key FROM acs_sex_age WHERE geo_id2 <> 'Id2')
SELECT source, count(*) AS n_keys, count(ref.key) AS n_matched, count(*) - count(ref.key) AS n_unmatched FROM k LEFT JOIN ref USING (key) GROUP BY source
