-- Cells shared by two or more exact station names.
WITH c AS (
  SELECT DISTINCT ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(long / 0.02::DOUBLE, 0)::BIGINT AS lo, nm_pol
  FROM station_reports WHERE lat IS NOT NULL AND long IS NOT NULL
)
SELECT li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid,
       COUNT(*)::BIGINT AS n_names, LIST_SORT(LIST(nm_pol)) AS names, MIN(nm_pol) AS first_name
FROM c GROUP BY li, lo HAVING COUNT(*) >= 2
