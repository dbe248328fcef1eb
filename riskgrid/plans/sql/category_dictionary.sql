-- Alphabetical codes of the top categories and whether stored codes agree.
WITH d AS (
  SELECT top_crime_type, (ROW_NUMBER() OVER (ORDER BY top_crime_type) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT top_crime_type FROM published_grid WHERE top_crime_type IS NOT NULL)
)
SELECT d.top_crime_type, d.code, COUNT(*)::BIGINT AS rows, BOOL_AND(g.top_crime_code = d.code) AS stored_code_agrees
FROM d JOIN published_grid g USING (top_crime_type) GROUP BY d.top_crime_type, d.code
