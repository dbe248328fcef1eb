-- Station report counts against current valid incidents, per station name and category.
WITH unp AS (
  SELECT nm_pol, 'murder' AS category, murder AS n FROM station_reports
  UNION ALL SELECT nm_pol, 'rape', rape FROM station_reports
  UNION ALL SELECT nm_pol, 'gangrape', gangrape FROM station_reports
  UNION ALL SELECT nm_pol, 'robbery', robbery FROM station_reports
  UNION ALL SELECT nm_pol, 'theft', theft FROM station_reports
  UNION ALL SELECT nm_pol, 'assualt murders', assault_murders FROM station_reports
  UNION ALL SELECT nm_pol, 'sexual harassement', sexual_harassment FROM station_reports
), rep AS (
  SELECT nm_pol, category, SUM(n) AS station_count FROM unp WHERE n > 0 GROUP BY nm_pol, category
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS rn FROM incident_log
  ) WHERE rn = 1
), fed AS (
  SELECT nm_pol, lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) AS category, COUNT(*) AS feed_incidents
  FROM cur
  WHERE lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) IN
        ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement')
    AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND occurred_at IS NOT NULL
  GROUP BY ALL
), b AS (
  SELECT COALESCE(r.nm_pol, f.nm_pol) AS nm_pol, COALESCE(r.category, f.category) AS category,
         COALESCE(station_count, 0)::BIGINT AS station_count, COALESCE(feed_incidents, 0)::BIGINT AS feed_incidents
  FROM rep r FULL OUTER JOIN fed f ON r.nm_pol = f.nm_pol AND r.category = f.category
)
SELECT *, station_count / NULLIF(SUM(station_count) OVER (PARTITION BY nm_pol), 0) AS station_share,
       feed_incidents / NULLIF(SUM(feed_incidents) OVER (PARTITION BY nm_pol), 0) AS feed_share,
       abs(station_count / NULLIF(SUM(station_count) OVER (PARTITION BY nm_pol), 0)
           - feed_incidents / NULLIF(SUM(feed_incidents) OVER (PARTITION BY nm_pol), 0)) AS share_gap
FROM b
