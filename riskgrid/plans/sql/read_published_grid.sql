-- The published grid, typed and defaulted, with the cyclical hour encoding.
WITH g AS (
  SELECT lat_grid, lon_grid, nm_pol, total_crimes, unique_crime_types, CAST(top_crime_type AS VARCHAR) AS top_crime_type,
         CASE WHEN mean_hour IS NULL OR isnan(mean_hour) THEN 12.0 ELSE mean_hour END AS mean_hour,
         CASE WHEN std_hour IS NULL OR isnan(std_hour) THEN 0.0 ELSE std_hour END AS std_hour,
         CASE WHEN night_prop IS NULL OR isnan(night_prop) THEN 0.0 ELSE night_prop END AS night_prop,
         risk_score, risk_type, top_crime_code
  FROM published_grid
)
SELECT *, sin(2 * pi() * mean_hour / 24) AS hour_sin, cos(2 * pi() * mean_hour / 24) AS hour_cos FROM g
