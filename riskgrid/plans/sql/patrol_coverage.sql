-- Patrol points in and around every cell holding a high-tier published row.
WITH high AS (
  SELECT ROUND_EVEN(lat_grid / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon_grid / 0.02::DOUBLE, 0)::BIGINT AS lo,
         COUNT(*)::BIGINT AS high_rows, COALESCE(SUM(total_crimes), 0)::BIGINT AS high_total
  FROM (SELECT DISTINCT * FROM published_grid WHERE lat_grid IS NOT NULL AND lon_grid IS NOT NULL)
  WHERE risk_type = 'high'
  GROUP BY 1, 2
), pts AS (
  SELECT ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo
  FROM patrol_points WHERE lat IS NOT NULL AND lon IS NOT NULL
), c AS (
  SELECT h.li, h.lo, h.high_rows, h.high_total,
         COUNT(p.li) FILTER (WHERE p.li = h.li AND p.lo = h.lo)::BIGINT AS points_in_cell,
         COUNT(p.li)::BIGINT AS points_nearby
  FROM high h LEFT JOIN pts p ON abs(p.li - h.li) <= 1 AND abs(p.lo - h.lo) <= 1
  GROUP BY h.li, h.lo, h.high_rows, h.high_total
)
SELECT li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid, high_rows, high_total,
       points_in_cell, points_nearby, points_nearby > 0 AS covered
FROM c
