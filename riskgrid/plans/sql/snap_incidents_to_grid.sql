-- Every current valid incident moved to its nearest published grid row (brute force).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS rn FROM incident_log
  ) WHERE rn = 1
), valid AS (
  SELECT incident_id, lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) AS crime_type, lat, lon FROM cur
  WHERE lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) IN ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement')
    AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND occurred_at IS NOT NULL
)
SELECT incident_id, crime_type, lat_grid, lon_grid, nm_pol, distance FROM (
  SELECT v.incident_id, v.crime_type, g.lat_grid, g.lon_grid, g.nm_pol,
         abs(v.lat - g.lat_grid) + abs(v.lon - g.lon_grid) AS distance,
         ROW_NUMBER() OVER (PARTITION BY v.incident_id ORDER BY abs(v.lat - g.lat_grid) + abs(v.lon - g.lon_grid),
           g.lat_grid, g.lon_grid, g.nm_pol NULLS FIRST) AS k
  FROM valid v CROSS JOIN published_grid g
) WHERE k = 1
