-- Status and first-result coordinates of each stored geocoder answer.
SELECT request_id, request_key, status, lat, lng FROM (SELECT request_id, request_key, fetched_at, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.results[0].geometry.location.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.results[0].geometry.location.lng') AS DOUBLE) END AS lng FROM geocode_responses)
