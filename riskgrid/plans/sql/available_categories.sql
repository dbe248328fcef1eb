-- Distinct top categories in code-point order.
SELECT (ROW_NUMBER() OVER (ORDER BY top_crime_type))::INTEGER AS position, top_crime_type
FROM (SELECT DISTINCT top_crime_type FROM published_grid WHERE top_crime_type IS NOT NULL)
