-- Every (report_id, problem) that affects the grid build.
SELECT report_id, 'missing_coordinates' AS problem FROM station_reports WHERE lat IS NULL OR long IS NULL
UNION ALL SELECT report_id, 'zero_coordinates' FROM station_reports WHERE lat = 0 OR long = 0
UNION ALL SELECT report_id, 'missing_count' FROM station_reports
  WHERE murder IS NULL OR rape IS NULL OR gangrape IS NULL OR robbery IS NULL OR theft IS NULL OR assault_murders IS NULL OR sexual_harassment IS NULL
UNION ALL SELECT report_id, 'all_zero' FROM station_reports
  WHERE COALESCE(murder,0) = 0 AND COALESCE(rape,0) = 0 AND COALESCE(gangrape,0) = 0 AND COALESCE(robbery,0) = 0
    AND COALESCE(theft,0) = 0 AND COALESCE(assault_murders,0) = 0 AND COALESCE(sexual_harassment,0) = 0
UNION ALL SELECT report_id, 'total_mismatch' FROM station_reports
  WHERE totalcrime <> COALESCE(murder,0) + COALESCE(rape,0) + COALESCE(gangrape,0) + COALESCE(robbery,0)
    + COALESCE(theft,0) + COALESCE(assault_murders,0) + COALESCE(sexual_harassment,0)
UNION ALL SELECT a.report_id, 'repeated_row' FROM station_reports a
  WHERE EXISTS (SELECT 1 FROM station_reports b WHERE b.report_id < a.report_id
    AND b.nm_pol IS NOT DISTINCT FROM a.nm_pol AND b.murder IS NOT DISTINCT FROM a.murder
    AND b.rape IS NOT DISTINCT FROM a.rape AND b.gangrape IS NOT DISTINCT FROM a.gangrape
    AND b.robbery IS NOT DISTINCT FROM a.robbery AND b.theft IS NOT DISTINCT FROM a.theft
    AND b.assault_murders IS NOT DISTINCT FROM a.assault_murders AND b.sexual_harassment IS NOT DISTINCT FROM a.sexual_harassment
    AND b.totarea IS NOT DISTINCT FROM a.totarea AND b.totalcrime IS NOT DISTINCT FROM a.totalcrime
    AND b.long IS NOT DISTINCT FROM a.long AND b.lat IS NOT DISTINCT FROM a.lat
    AND b.crime_per_area IS NOT DISTINCT FROM a.crime_per_area AND b.area IS NOT DISTINCT FROM a.area)
