-- The risk grid from real incidents and hours.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS rn FROM incident_log
  ) WHERE rn = 1
), chk AS (
  SELECT *, lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) AS norm FROM cur
), rsn AS (
  SELECT *, CASE WHEN crime_type IS NULL THEN 'missing_type'
                 WHEN norm NOT IN ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement') THEN 'unknown_type'
                 WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinates'
                 WHEN lat = 0 OR lon = 0 THEN 'zero_coordinates'
                 WHEN occurred_at IS NULL THEN 'missing_time' END AS reason
  FROM chk
), valid AS (
  SELECT incident_id, nm_pol, norm AS crime_type, lat, lon, occurred_at, hour(occurred_at)::INTEGER AS hour,
         reported_at, recorded_at,
         ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo
  FROM rsn WHERE reason IS NULL
), c AS (
  SELECT li, lo, nm_pol, crime_type, COUNT(*) AS cnt FROM valid GROUP BY li, lo, nm_pol, crime_type
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY li, lo, nm_pol ORDER BY cnt DESC, crime_type) AS pos FROM c
), tops AS (
  SELECT li, lo, nm_pol, COUNT(*)::BIGINT AS unique_crime_types,
         MAX(CASE WHEN pos = 1 THEN crime_type END) AS m, MAX(CASE WHEN pos = 1 THEN cnt END) AS mc,
         MAX(CASE WHEN pos = 2 THEN crime_type END) AS r, MAX(CASE WHEN pos = 2 THEN cnt END) AS rc
  FROM ranked GROUP BY li, lo, nm_pol
), hours AS (
  SELECT li, lo, nm_pol, COUNT(*)::BIGINT AS total_crimes, AVG(hour) AS mean_hour,
         CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE STDDEV_SAMP(hour) END AS std_hour,
         AVG(CASE WHEN hour BETWEEN 0 AND 6 THEN 1.0 ELSE 0.0 END) AS night_prop
  FROM valid GROUP BY li, lo, nm_pol
), g AS (
  SELECT h.*, t.unique_crime_types,
         CASE WHEN t.m = 'theft' AND t.rc IS NOT NULL AND t.rc::DOUBLE / t.mc::DOUBLE > 0.4 THEN t.r ELSE t.m END AS top_crime_type,
         h.total_crimes::DOUBLE / MAX(h.total_crimes) OVER () AS risk_score, COUNT(*) OVER () AS n
  FROM hours h JOIN tops t USING (li, lo, nm_pol)
), o AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY risk_score, li, lo, nm_pol) AS rk FROM g
)
SELECT li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid, nm_pol, total_crimes,
       unique_crime_types, top_crime_type, mean_hour, std_hour, night_prop, risk_score,
       CASE WHEN 3 * (rk - 1) <= n - 1 THEN 'low' WHEN 3 * (rk - 1) <= 2 * (n - 1) THEN 'medium' ELSE 'high' END AS risk_type,
       (DENSE_RANK() OVER (ORDER BY top_crime_type) - 1)::INTEGER AS top_crime_code
FROM o
