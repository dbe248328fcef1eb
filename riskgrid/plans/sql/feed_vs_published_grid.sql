-- Current valid incidents per cell and station against the published grid's rows, totals and highest tier.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS rn FROM incident_log
  ) WHERE rn = 1
), valid AS (
  SELECT nm_pol,
         ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon / 0.02::DOUBLE, 0)::BIGINT AS lo
  FROM cur
  WHERE lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) IN
        ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement')
    AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND occurred_at IS NOT NULL
), fed AS (
  SELECT li, lo, nm_pol, COUNT(*) AS feed_incidents FROM valid GROUP BY li, lo, nm_pol
), pub AS (
  SELECT ROUND_EVEN(lat_grid / 0.02::DOUBLE, 0)::BIGINT AS li, ROUND_EVEN(lon_grid / 0.02::DOUBLE, 0)::BIGINT AS lo,
         nm_pol, COUNT(*) AS published_rows, COALESCE(SUM(total_crimes), 0) AS published_total,
         MAX(CASE risk_type WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END) AS tier
  FROM (SELECT DISTINCT * FROM published_grid WHERE lat_grid IS NOT NULL AND lon_grid IS NOT NULL)
  GROUP BY 1, 2, nm_pol
), b AS (
  SELECT COALESCE(f.li, p.li) AS li, COALESCE(f.lo, p.lo) AS lo,
         CASE WHEN f.li IS NOT NULL THEN f.nm_pol ELSE p.nm_pol END AS nm_pol,
         COALESCE(feed_incidents, 0)::BIGINT AS feed_incidents,
         COALESCE(published_rows, 0)::BIGINT AS published_rows,
         COALESCE(published_total, 0)::BIGINT AS published_total,
         tier,
         CASE WHEN p.li IS NULL THEN 'feed_only' WHEN f.li IS NULL THEN 'published_only' ELSE 'both' END AS status
  FROM fed f FULL OUTER JOIN pub p ON f.li = p.li AND f.lo = p.lo AND f.nm_pol IS NOT DISTINCT FROM p.nm_pol
), s AS (
  SELECT *, feed_incidents / NULLIF(SUM(feed_incidents) OVER (), 0) AS feed_share,
            published_total / NULLIF(SUM(published_total) OVER (), 0) AS published_share
  FROM b
)
SELECT li::DOUBLE * 0.02::DOUBLE AS lat_grid, lo::DOUBLE * 0.02::DOUBLE AS lon_grid, nm_pol,
       feed_incidents, published_rows, published_total,
       CASE tier WHEN 1 THEN 'low' WHEN 2 THEN 'medium' WHEN 3 THEN 'high' END AS published_tier,
       feed_share, published_share, feed_share - published_share AS share_gap, status
FROM s
