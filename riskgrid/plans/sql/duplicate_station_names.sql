-- Names whose reports fall in two or more grid cells.
SELECT nm_pol,
       COUNT(DISTINCT (ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT, ROUND_EVEN(long / 0.02::DOUBLE, 0)::BIGINT))::BIGINT AS n_cells,
       COUNT(*)::BIGINT AS n_reports
FROM station_reports WHERE lat IS NOT NULL AND long IS NOT NULL
GROUP BY nm_pol
HAVING COUNT(DISTINCT (ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT, ROUND_EVEN(long / 0.02::DOUBLE, 0)::BIGINT)) >= 2
