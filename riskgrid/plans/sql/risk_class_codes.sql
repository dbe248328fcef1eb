-- Alphabetical class codes of the tier target.
SELECT risk_type, (ROW_NUMBER() OVER (ORDER BY risk_type) - 1)::INTEGER AS code, COUNT(*)::BIGINT AS rows
FROM published_grid WHERE risk_type IS NOT NULL GROUP BY risk_type
