-- Inpatient length of stay in hours per organization and encounter class (brute force).
WITH enc AS (
    SELECT regexp_extract(json_extract_string(resource, '$.serviceProvider.reference'), '([^/:|]*)$', 1) AS organization_id,
           json_extract_string(resource, '$.status') AS status,
           json_extract_string(resource, '$.class.code') AS encounter_class,
           TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_at,
           TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS end_at
    FROM staged_resources
    WHERE resource_type = 'Encounter'
), stays AS (
    SELECT organization_id, encounter_class,
           (epoch_us(end_at) - epoch_us(start_at)) / 3600000000.0 AS los_hours
    FROM enc
    WHERE encounter_class IN (SELECT code FROM value_sets WHERE set_name = 'inpatient_classes')
      AND status IS DISTINCT FROM 'entered-in-error'
      AND start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at
)
SELECT organization_id, encounter_class, count(*) AS n_stays, avg(los_hours) AS mean_los_hours,
       min(los_hours) AS min_los_hours, max(los_hours) AS max_los_hours
FROM stays
GROUP BY organization_id, encounter_class
