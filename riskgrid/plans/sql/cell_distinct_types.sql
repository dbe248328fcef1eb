-- Distinct categories per cell and station name, with their sorted list.
WITH w AS (
  SELECT nm_pol, category,
         ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo
  FROM (SELECT report_id, nm_pol, lat, long AS lon, 'murder' AS category, murder AS n FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'rape', rape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'gangrape', gangrape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'robbery', robbery FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'theft', theft FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'assualt murders', assault_murders FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'sexual harassement', sexual_harassment FROM station_reports) WHERE n > 0 AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid, nm_pol,
       COUNT(DISTINCT category)::BIGINT AS unique_crime_types,
       LIST_SORT(LIST_DISTINCT(LIST(category))) AS categories
FROM w GROUP BY li, lo, nm_pol
