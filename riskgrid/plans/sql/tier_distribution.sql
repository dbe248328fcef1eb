-- Rows and share per stored tier.
SELECT risk_type, COUNT(*)::BIGINT AS rows, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM published_grid GROUP BY risk_type
