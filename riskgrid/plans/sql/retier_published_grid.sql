-- Score, rank and tier of every published row recomputed from its total.
WITH s AS (
  SELECT *, CASE WHEN MAX(total_crimes) OVER () > 0 THEN total_crimes::DOUBLE / MAX(total_crimes) OVER () ELSE 0.0 END AS new_score,
         COUNT(*) OVER () AS n
  FROM published_grid
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY new_score, lat_grid, lon_grid, nm_pol NULLS FIRST, total_crimes NULLS FIRST,
         unique_crime_types NULLS FIRST, top_crime_type NULLS FIRST, mean_hour NULLS FIRST, std_hour NULLS FIRST,
         night_prop NULLS FIRST, risk_score NULLS FIRST, risk_type NULLS FIRST, top_crime_code NULLS FIRST) AS rk
  FROM s
)
SELECT rk::BIGINT AS rank, lat_grid, lon_grid, nm_pol, total_crimes, new_score AS risk_score,
       CASE WHEN 3 * (rk - 1) <= n - 1 THEN 'low' WHEN 3 * (rk - 1) <= 2 * (n - 1) THEN 'medium' ELSE 'high' END AS risk_type,
       risk_type AS stored_risk_type
FROM r
