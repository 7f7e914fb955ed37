-- Best geocoder answer per lookup key: latest with coordinates, else latest of any kind.
WITH g AS (SELECT request_id, request_key, fetched_at, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.results[0].geometry.location.lat') AS DOUBLE) END AS lat,
  CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.results[0].geometry.location.lng') AS DOUBLE) END AS lng FROM geocode_responses),
h AS (SELECT *, (lat IS NOT NULL AND lng IS NOT NULL) AS ok FROM g)
SELECT request_key, request_id, fetched_at, status, CASE WHEN ok THEN lat END AS lat, CASE WHEN ok THEN lng END AS lng FROM h
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY ok DESC, fetched_at DESC, request_id DESC) = 1
