-- Mode, runner-up and the theft-yielding top category per cell and name.
WITH w AS (
  SELECT report_id, nm_pol, category,
         ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo,
         GREATEST(1, FLOOR(n * (CASE category WHEN 'murder' THEN 20.0 WHEN 'gangrape' THEN 18.0 WHEN 'rape' THEN 15.0 WHEN 'sexual harassement' THEN 15.0 WHEN 'assualt murders' THEN 12.0 WHEN 'robbery' THEN 8.0 WHEN 'theft' THEN 1.0 END)))::BIGINT AS weighted
  FROM (SELECT report_id, nm_pol, lat, long AS lon, 'murder' AS category, murder AS n FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'rape', rape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'gangrape', gangrape FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'robbery', robbery FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'theft', theft FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'assualt murders', assault_murders FROM station_reports
  UNION ALL SELECT report_id, nm_pol, lat, long, 'sexual harassement', sexual_harassment FROM station_reports) WHERE n > 0 AND lat IS NOT NULL AND lon IS NOT NULL
), c AS (
  SELECT li, lo, nm_pol, category, SUM(weighted) AS cnt FROM w GROUP BY li, lo, nm_pol, category
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY li, lo, nm_pol ORDER BY cnt DESC, category) AS pos FROM c
), cells AS (
  SELECT li, lo, nm_pol,
         SUM(cnt)::BIGINT AS total_crimes,
         COUNT(*)::BIGINT AS unique_crime_types,
         MAX(CASE WHEN pos = 1 THEN category END) AS mode_category,
         MAX(CASE WHEN pos = 1 THEN cnt END)::BIGINT AS mode_count,
         MAX(CASE WHEN pos = 2 THEN category END) AS runner_up_category,
         MAX(CASE WHEN pos = 2 THEN cnt END)::BIGINT AS runner_up_count
  FROM ranked GROUP BY li, lo, nm_pol
), top AS (
  SELECT *, li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid,
         CASE WHEN mode_category = 'theft' AND runner_up_count IS NOT NULL
                   AND runner_up_count::DOUBLE / mode_count::DOUBLE > 0.4
              THEN runner_up_category ELSE mode_category END AS top_crime_type
  FROM cells
)
SELECT lat_grid, lon_grid, nm_pol, mode_category, mode_count, runner_up_category, runner_up_count, top_crime_type
FROM top
