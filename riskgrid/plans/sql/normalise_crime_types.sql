-- Every raw crime type spelling, its category and its row count.
SELECT crime_type AS raw_crime_type,
       CASE WHEN lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) IN ('murder','rape','gangrape','robbery','theft','assualt murders','sexual harassement')
            THEN lower(regexp_replace(crime_type, '^[ \t]+|[ \t]+$', '', 'g')) END AS category,
       COUNT(*)::BIGINT AS rows
FROM incident_log GROUP BY crime_type
