-- Encounters, distinct patients and inpatient encounters per organization and start month (brute force).
WITH enc AS (
    SELECT regexp_extract(json_extract_string(resource, '$.serviceProvider.reference'), '([^/:|]*)$', 1) AS organization_id,
           regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           json_extract_string(resource, '$.status') AS status,
           json_extract_string(resource, '$.class.code') AS encounter_class,
           TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_at
    FROM staged_resources
    WHERE resource_type = 'Encounter'
)
SELECT organization_id,
       CAST(date_trunc('month', start_at) AS DATE) AS month,
       count(*) AS n_encounters,
       count(DISTINCT patient_id) AS n_patients,
       count(*) FILTER (WHERE encounter_class IN
             (SELECT code FROM value_sets WHERE set_name = 'inpatient_classes')) AS n_inpatient
FROM enc
WHERE status IS DISTINCT FROM 'entered-in-error' AND start_at IS NOT NULL
GROUP BY organization_id, CAST(date_trunc('month', start_at) AS DATE)
