-- The five lowest-scoring rows tiered low.
SELECT (ROW_NUMBER() OVER (ORDER BY risk_score, lat_grid, lon_grid, nm_pol NULLS FIRST, total_crimes, top_crime_type NULLS FIRST))::INTEGER AS rank,
       lat_grid, lon_grid, nm_pol, risk_score, total_crimes, top_crime_type
FROM published_grid WHERE risk_type = 'low'
ORDER BY rank LIMIT 5
