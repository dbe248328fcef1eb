-- Balancing weight, the fixed weight and the weight rank per category.
WITH t AS (
  SELECT 'murder' AS category, COALESCE(SUM(murder), 0)::BIGINT AS total FROM station_reports
  UNION ALL SELECT 'rape', COALESCE(SUM(rape), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'gangrape', COALESCE(SUM(gangrape), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'robbery', COALESCE(SUM(robbery), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'theft', COALESCE(SUM(theft), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'assualt murders', COALESCE(SUM(assault_murders), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'sexual harassement', COALESCE(SUM(sexual_harassment), 0)::BIGINT FROM station_reports
), w AS (
  SELECT category,
         CASE WHEN total > 0 THEN LEAST(20.0, 3.0 * SQRT((MAX(total) OVER ())::DOUBLE / total)) ELSE 1.0 END AS balanced_weight,
         CASE category WHEN 'murder' THEN 20.0 WHEN 'gangrape' THEN 18.0 WHEN 'rape' THEN 15.0 WHEN 'sexual harassement' THEN 15.0 WHEN 'assualt murders' THEN 12.0 WHEN 'robbery' THEN 8.0 WHEN 'theft' THEN 1.0 END AS weight
  FROM t
)
SELECT category, balanced_weight, weight::DOUBLE AS weight,
       (ROW_NUMBER() OVER (ORDER BY weight DESC, category))::INTEGER AS weight_rank
FROM w
