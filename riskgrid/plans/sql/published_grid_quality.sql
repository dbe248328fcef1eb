-- Offending row counts for the eight serving checks.
WITH m AS (SELECT MAX(total_crimes) AS mx FROM published_grid),
d AS (
  SELECT top_crime_type, (ROW_NUMBER() OVER (ORDER BY top_crime_type) - 1) AS code
  FROM (SELECT DISTINCT top_crime_type FROM published_grid WHERE top_crime_type IS NOT NULL)
),
g AS (
  SELECT p.*, CASE WHEN m.mx > 0 THEN p.total_crimes::DOUBLE / m.mx ELSE 0.0 END AS expected, d.code
  FROM published_grid p CROSS JOIN m LEFT JOIN d ON p.top_crime_type = d.top_crime_type
)
SELECT 'repeated_rows' AS "check", (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM published_grid GROUP BY lat_grid, lon_grid, nm_pol, total_crimes, unique_crime_types, top_crime_type, mean_hour, std_hour, night_prop, risk_score, risk_type, top_crime_code))::BIGINT AS rows
UNION ALL SELECT 'repeated_keys', (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM published_grid GROUP BY lat_grid, lon_grid, nm_pol))::BIGINT
UNION ALL SELECT 'null_names', (SELECT COUNT(*) FROM g WHERE nm_pol IS NULL)::BIGINT
UNION ALL SELECT 'null_top_types', (SELECT COUNT(*) FROM g WHERE top_crime_type IS NULL)::BIGINT
UNION ALL SELECT 'missing_hour_stats', (SELECT COUNT(*) FROM g WHERE mean_hour IS NULL OR isnan(mean_hour) OR std_hour IS NULL OR isnan(std_hour) OR night_prop IS NULL OR isnan(night_prop))::BIGINT
UNION ALL SELECT 'score_mismatch', (SELECT COUNT(*) FROM g WHERE abs(risk_score - expected) > 1e-9 * abs(expected))::BIGINT
UNION ALL SELECT 'code_mismatch', (SELECT COUNT(*) FROM g WHERE top_crime_type IS NOT NULL AND top_crime_code IS DISTINCT FROM code)::BIGINT
UNION ALL SELECT 'bad_tier', (SELECT COUNT(*) FROM g WHERE risk_type IS NULL OR risk_type NOT IN ('low', 'medium', 'high'))::BIGINT
