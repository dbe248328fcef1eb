-- The five highest-scoring rows tiered high.
SELECT (ROW_NUMBER() OVER (ORDER BY risk_score DESC, lat_grid, lon_grid, nm_pol NULLS FIRST, total_crimes DESC, top_crime_type NULLS FIRST))::INTEGER AS rank,
       lat_grid, lon_grid, nm_pol, risk_score, total_crimes, top_crime_type
FROM published_grid WHERE risk_type = 'high'
ORDER BY rank LIMIT 5
