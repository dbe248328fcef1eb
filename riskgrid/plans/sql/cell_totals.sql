-- Weighted incidents and contributing reports per cell and station name.
WITH w AS (
  SELECT report_id, nm_pol,
         ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo,
         GREATEST(1, FLOOR(n * (CASE category WHEN 'murder' THEN 20.0 WHEN 'gangrape' THEN 18.0 WHEN 'rape' THEN 15.0 WHEN 'sexual harassement' THEN 15.0 WHEN 'assualt murders' THEN 12.0 WHEN 'robbery' THEN 8.0 WHEN 'theft' THEN 1.0 END)))::BIGINT AS weighted
  FROM (SELECT report_id, nm_pol, lat, long AS lon, 'murder' AS category, murder AS n FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'rape', rape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'gangrape', gangrape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'robbery', robbery FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'theft', theft FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'assualt murders', assault_murders FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'sexual harassement', sexual_harassment FROM station_reports) WHERE n > 0 AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid, nm_pol,
       SUM(weighted)::BIGINT AS total_crimes, COUNT(DISTINCT report_id)::BIGINT AS reports
FROM w GROUP BY li, lo, nm_pol
