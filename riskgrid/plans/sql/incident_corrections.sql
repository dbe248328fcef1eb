-- Incidents with two or more distinct versions.
WITH v AS (SELECT DISTINCT incident_id, recorded_at, crime_type FROM incident_log),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at) AS a,
            ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC) AS z,
            COUNT(*) OVER (PARTITION BY incident_id) AS versions
  FROM v
), p AS (
  SELECT incident_id, MAX(versions)::BIGINT AS versions, MIN(recorded_at) AS first_recorded_at, MAX(recorded_at) AS last_recorded_at,
         MAX(CASE WHEN a = 1 THEN crime_type END) AS first_crime_type, MAX(CASE WHEN z = 1 THEN crime_type END) AS last_crime_type
  FROM o GROUP BY incident_id
)
SELECT incident_id, versions, first_recorded_at, last_recorded_at, first_crime_type, last_crime_type,
       lower(regexp_replace(first_crime_type, '^[ \t]+|[ \t]+$', '', 'g')) IS DISTINCT FROM
       lower(regexp_replace(last_crime_type, '^[ \t]+|[ \t]+$', '', 'g')) AS category_changed
FROM p WHERE versions >= 2
