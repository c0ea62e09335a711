-- Inpatients per organization and day: every stay is compared with every day (brute force).
WITH stays AS (
    SELECT regexp_extract(json_extract_string(resource, '$.serviceProvider.reference'), '([^/:|]*)$', 1) AS organization_id,
           TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_at,
           TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS end_at
    FROM staged_resources
    WHERE resource_type = 'Encounter'
      AND json_extract_string(resource, '$.class.code') IN (SELECT code FROM value_sets WHERE set_name = 'inpatient_classes')
      AND json_extract_string(resource, '$.status') IS DISTINCT FROM 'entered-in-error'
), kept AS (
    SELECT * FROM stays WHERE start_at IS NOT NULL AND (end_at IS NULL OR end_at >= start_at)
), days AS (
    SELECT CAST(unnest(generate_series(min(CAST(start_at AS DATE)),
                                       max(greatest(CAST(start_at AS DATE), coalesce(CAST(end_at AS DATE), CAST(start_at AS DATE)))),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM kept
)
SELECT organization_id, day,
       count(*) FILTER (WHERE start_at < CAST(day + 1 AS TIMESTAMPTZ)
                          AND (end_at IS NULL OR end_at >= CAST(day + 1 AS TIMESTAMPTZ))) AS n_present,
       count(*) FILTER (WHERE CAST(start_at AS DATE) = day) AS n_admitted,
       count(*) FILTER (WHERE CAST(end_at AS DATE) = day) AS n_discharged
FROM kept, days
GROUP BY organization_id, day
HAVING n_present > 0 OR n_admitted > 0 OR n_discharged > 0
