-- Rows at each stage of the station grid build.
WITH w AS (
  SELECT report_id, nm_pol, lat, lon, GREATEST(1, FLOOR(n * (CASE category WHEN 'murder' THEN 20.0 WHEN 'gangrape' THEN 18.0 WHEN 'rape' THEN 15.0 WHEN 'sexual harassement' THEN 15.0 WHEN 'assualt murders' THEN 12.0 WHEN 'robbery' THEN 8.0 WHEN 'theft' THEN 1.0 END)))::BIGINT AS weighted
  FROM (SELECT report_id, nm_pol, lat, long AS lon, 'murder' AS category, murder AS n FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'rape', rape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'gangrape', gangrape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'robbery', robbery FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'theft', theft FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'assualt murders', assault_murders FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'sexual harassement', sexual_harassment FROM station_reports) WHERE n > 0
)
SELECT 'stations' AS stage, (SELECT COUNT(*) FROM station_reports)::BIGINT AS rows
UNION ALL SELECT 'incidents', (SELECT COALESCE(SUM(weighted), 0) FROM w)::BIGINT
UNION ALL SELECT 'grid', (SELECT COUNT(*) FROM (SELECT DISTINCT ROUND_EVEN(lat / 0.02::DOUBLE, 0), ROUND_EVEN(lon / 0.02::DOUBLE, 0), nm_pol FROM w WHERE lat IS NOT NULL AND lon IS NOT NULL))::BIGINT
