-- Nearest published grid row of every located patrol point (brute force).
WITH pairs AS (
  SELECT p.point_id, g.lat_grid, g.lon_grid, g.nm_pol,
         abs(p.lat - g.lat_grid) + abs(p.lon - g.lon_grid) AS distance,
         ROW_NUMBER() OVER (PARTITION BY p.point_id ORDER BY abs(p.lat - g.lat_grid) + abs(p.lon - g.lon_grid),
           g.lat_grid, g.lon_grid, g.nm_pol NULLS FIRST, g.total_crimes NULLS FIRST, g.unique_crime_types NULLS FIRST,
           g.std_hour NULLS FIRST, g.night_prop NULLS FIRST, g.mean_hour NULLS FIRST) AS k
  FROM patrol_points p CROSS JOIN published_grid g
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
)
SELECT point_id, lat_grid, lon_grid, nm_pol, distance FROM pairs WHERE k = 1
