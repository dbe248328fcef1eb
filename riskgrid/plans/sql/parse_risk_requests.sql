-- Valid scoring requests, typed, one per request_id.
WITH j AS (
  SELECT request_id, received_at, body, TRY_CAST(body AS JSON) AS v FROM risk_requests
), f AS (
  SELECT *, json_type(v) AS vt,
         json_type(v, '$.lat') AS lat_t, json_type(v, '$.lon') AS lon_t,
         json_type(v, '$.hour') AS hour_t, json_type(v, '$.top_crime_type') AS type_t,
         json_extract_string(v, '$.lat') AS lat_s, json_extract_string(v, '$.lon') AS lon_s,
         json_extract_string(v, '$.hour') AS hour_s, json_extract_string(v, '$.top_crime_type') AS type_s
  FROM j
), c AS (
  SELECT *,
    CASE WHEN v IS NULL OR vt IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN lat_t IS NULL OR lat_t = 'NULL' THEN 'missing_lat'
         WHEN NOT (lat_t IN ('UBIGINT','BIGINT','DOUBLE') OR (lat_t = 'VARCHAR' AND regexp_full_match(lat_s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) THEN 'bad_lat'
         WHEN lon_t IS NULL OR lon_t = 'NULL' THEN 'missing_lon'
         WHEN NOT (lon_t IN ('UBIGINT','BIGINT','DOUBLE') OR (lon_t = 'VARCHAR' AND regexp_full_match(lon_s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) THEN 'bad_lon'
         WHEN hour_t IS NOT NULL AND NOT (hour_t IN ('UBIGINT','BIGINT')
              OR (hour_t = 'DOUBLE' AND hour_s::DOUBLE = floor(hour_s::DOUBLE))
              OR (hour_t = 'VARCHAR' AND regexp_full_match(hour_s, '[+-]?[0-9]+'))) THEN 'bad_hour'
         WHEN type_t IS NOT NULL AND type_t <> 'VARCHAR' THEN 'bad_type' END AS reason
  FROM f
)
SELECT DISTINCT request_id, received_at, lat_s::DOUBLE AS lat, lon_s::DOUBLE AS lon,
       CASE WHEN hour_t IS NULL THEN 12 ELSE hour_s::DOUBLE::INTEGER END AS hour,
       CASE WHEN type_t IS NULL THEN 'Unknown' ELSE type_s END AS top_crime_type
FROM c WHERE reason IS NULL
