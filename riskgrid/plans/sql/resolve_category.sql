-- Known category code of every patrol point's requested category.
WITH d AS (
  SELECT top_crime_type, (ROW_NUMBER() OVER (ORDER BY top_crime_type) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT top_crime_type FROM published_grid WHERE top_crime_type IS NOT NULL)
)
SELECT p.point_id, COALESCE(d.top_crime_type, (SELECT MIN(top_crime_type) FROM published_grid)) AS category_used,
       COALESCE(d.code, 0)::INTEGER AS category_code, d.top_crime_type IS NOT NULL AS known
FROM patrol_points p LEFT JOIN d ON p.top_crime_type = d.top_crime_type
