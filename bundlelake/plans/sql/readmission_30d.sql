-- Inpatient stays and the next inpatient admission of the same patient (brute force).
WITH enc AS (
    SELECT resource_id AS encounter_id,
           regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           json_extract_string(resource, '$.status') AS status,
           json_extract_string(resource, '$.class.code') AS encounter_class,
           TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_at,
           TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS end_at
    FROM staged_resources
    WHERE resource_type = 'Encounter'
), inpatient AS (
    SELECT * FROM enc
    WHERE encounter_class IN (SELECT code FROM value_sets WHERE set_name = 'inpatient_classes')
      AND status IS DISTINCT FROM 'entered-in-error'
      AND start_at IS NOT NULL
), nxt AS (
    SELECT a.encounter_id, a.patient_id, a.end_at AS discharge_at,
           (SELECT min(b.start_at) FROM inpatient b
            WHERE b.patient_id = a.patient_id AND b.encounter_id <> a.encounter_id
              AND b.start_at >= a.end_at) AS next_admit_at
    FROM inpatient a
    WHERE a.end_at IS NOT NULL
)
SELECT encounter_id, patient_id, discharge_at, next_admit_at,
       (epoch_us(next_admit_at) - epoch_us(discharge_at)) / 86400000000.0 AS days_to_readmit,
       coalesce(next_admit_at <= discharge_at + INTERVAL 720 HOUR, false) AS readmitted
FROM nxt
