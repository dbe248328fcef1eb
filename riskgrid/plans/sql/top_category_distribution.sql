-- Rows and percentage per top category, largest first.
SELECT (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, top_crime_type))::INTEGER AS position, top_crime_type,
       COUNT(*)::BIGINT AS rows, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM published_grid) AS pct
FROM published_grid WHERE top_crime_type IS NOT NULL GROUP BY top_crime_type
