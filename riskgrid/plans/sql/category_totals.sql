-- Yearly total and share of each category.
WITH t AS (
  SELECT 'murder' AS category, COALESCE(SUM(murder), 0)::BIGINT AS total FROM station_reports
  UNION ALL SELECT 'rape', COALESCE(SUM(rape), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'gangrape', COALESCE(SUM(gangrape), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'robbery', COALESCE(SUM(robbery), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'theft', COALESCE(SUM(theft), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'assualt murders', COALESCE(SUM(assault_murders), 0)::BIGINT FROM station_reports
  UNION ALL SELECT 'sexual harassement', COALESCE(SUM(sexual_harassment), 0)::BIGINT FROM station_reports
)
SELECT category, total,
       CASE WHEN SUM(total) OVER () > 0 THEN total::DOUBLE / SUM(total) OVER () END AS share
FROM t
