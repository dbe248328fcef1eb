-- The ten most frequent top categories.
SELECT (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, top_crime_type))::INTEGER AS rank, top_crime_type, COUNT(*)::BIGINT AS rows
FROM published_grid WHERE top_crime_type IS NOT NULL GROUP BY top_crime_type
ORDER BY rank LIMIT 10
