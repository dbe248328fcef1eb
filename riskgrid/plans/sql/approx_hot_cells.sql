-- The ten busiest cells by current valid incidents (exact counts).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS rn FROM incident_log
  ) WHERE rn = 1
), chk AS (
  SELECT *, lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) AS norm FROM cur
), rsn AS (
  SELECT *, CASE WHEN crime_type IS NULL THEN 'missing_type'
                 WHEN norm NOT IN ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement') THEN 'unknown_type'
                 WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinates'
                 WHEN lat = 0 OR lon = 0 THEN 'zero_coordinates'
                 WHEN occurred_at IS NULL THEN 'missing_time' END AS reason
  FROM chk
), valid AS (
  SELECT incident_id, nm_pol, norm AS crime_type, lat, lon, occurred_at, hour(occurred_at)::INTEGER AS hour,
         reported_at, recorded_at,
         ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo
  FROM rsn WHERE reason IS NULL
)
SELECT (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, li, lo))::INTEGER AS rank,
       li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid, COUNT(*)::BIGINT AS incidents_estimate
FROM valid GROUP BY li, lo ORDER BY rank LIMIT 10
