-- Rows per tier and the total of weighted incidents.
SELECT COUNT(*)::BIGINT AS grid_rows,
       COUNT(*) FILTER (WHERE risk_type = 'high')::BIGINT AS high_rows,
       COUNT(*) FILTER (WHERE risk_type = 'medium')::BIGINT AS medium_rows,
       COUNT(*) FILTER (WHERE risk_type = 'low')::BIGINT AS low_rows,
       SUM(total_crimes)::BIGINT AS total_incidents
FROM published_grid
