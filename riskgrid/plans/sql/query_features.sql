-- The six unscaled model features of every located patrol point.
WITH m AS (
  SELECT * FROM (
    SELECT p.point_id, p.hour, p.top_crime_type AS asked, g.*,
           abs(p.lat - g.lat_grid) + abs(p.lon - g.lon_grid) AS distance,
           ROW_NUMBER() OVER (PARTITION BY p.point_id ORDER BY abs(p.lat - g.lat_grid) + abs(p.lon - g.lon_grid),
             g.lat_grid, g.lon_grid, g.nm_pol NULLS FIRST, g.total_crimes NULLS FIRST, g.unique_crime_types NULLS FIRST,
             g.std_hour NULLS FIRST, g.night_prop NULLS FIRST, g.mean_hour NULLS FIRST) AS k
    FROM patrol_points p CROSS JOIN published_grid g
    WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
  ) WHERE k = 1
), u AS (
  SELECT *, CASE WHEN hour IS NULL THEN 12.0 WHEN hour BETWEEN 0 AND 23 THEN hour::DOUBLE
                 WHEN mean_hour IS NULL OR isnan(mean_hour) THEN 12.0 ELSE mean_hour END AS hour_used
  FROM m
), d AS (
  SELECT top_crime_type AS entry, (ROW_NUMBER() OVER (ORDER BY top_crime_type) - 1)::DOUBLE AS code
  FROM (SELECT DISTINCT top_crime_type FROM published_grid WHERE top_crime_type IS NOT NULL)
), f AS (
  SELECT u.point_id, total_crimes::DOUBLE AS total_crimes, unique_crime_types::DOUBLE AS unique_crime_types,
         hour_used AS hour_feature,
         CASE WHEN std_hour IS NULL OR isnan(std_hour) THEN 0.0 ELSE std_hour END AS std_hour,
         CASE WHEN night_prop IS NULL OR isnan(night_prop) THEN 0.0 ELSE night_prop END AS night_prop,
         COALESCE(d.code, 0.0) AS category_code
  FROM u LEFT JOIN d ON u.asked = d.entry
)
SELECT *, [total_crimes, unique_crime_types, hour_feature, std_hour, night_prop, category_code] AS features FROM f
