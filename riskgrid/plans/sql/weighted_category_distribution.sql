-- Weighted incidents and their percentage per category.
WITH w AS (
  SELECT category, SUM(GREATEST(1, FLOOR(n * (CASE category WHEN 'murder' THEN 20.0 WHEN 'gangrape' THEN 18.0 WHEN 'rape' THEN 15.0 WHEN 'sexual harassement' THEN 15.0 WHEN 'assualt murders' THEN 12.0 WHEN 'robbery' THEN 8.0 WHEN 'theft' THEN 1.0 END))))::BIGINT AS incidents
  FROM (SELECT report_id, nm_pol, lat, long AS lon, 'murder' AS category, murder AS n FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'rape', rape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'gangrape', gangrape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'robbery', robbery FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'theft', theft FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'assualt murders', assault_murders FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'sexual harassement', sexual_harassment FROM station_reports) WHERE n > 0 GROUP BY category
)
SELECT category, incidents, 100.0 * incidents / SUM(incidents) OVER () AS pct FROM w WHERE incidents > 0
