-- Latest reading of each vital sign per patient (brute force over every coding).
WITH obs AS (
    SELECT resource_id AS observation_id,
           json_extract_string(resource, '$.status') AS status,
           regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           TRY_CAST(json_extract_string(resource, '$.effectiveDateTime') AS TIMESTAMPTZ) AS effective_at,
           TRY_CAST(json_extract(resource, '$.valueQuantity.value') AS DOUBLE) AS value_numeric,
           json_extract_string(resource, '$.valueQuantity.unit') AS unit,
           resource
    FROM staged_resources
    WHERE resource_type = 'Observation'
), coded AS (
    SELECT DISTINCT o.observation_id, o.patient_id, o.effective_at, o.value_numeric, o.unit,
           json_extract_string(c.value, '$.system') AS system,
           json_extract_string(c.value, '$.code') AS code
    FROM obs o, json_each(json_extract(o.resource, '$.code.coding')) c
    WHERE o.status IS DISTINCT FROM 'entered-in-error'
      AND o.patient_id IS NOT NULL AND o.patient_id <> '' AND o.effective_at IS NOT NULL
      AND json_type(json_extract(o.resource, '$.code.coding')) = 'ARRAY'
), vs AS (
    SELECT DISTINCT system, code, display FROM value_sets WHERE set_name = 'vital_signs'
), matched AS (
    SELECT coded.*, vs.display AS vital_sign FROM coded JOIN vs USING (system, code)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, system, code
                                 ORDER BY effective_at DESC, observation_id DESC) AS rn,
           count(*) OVER (PARTITION BY patient_id, system, code) AS n_readings
    FROM matched
)
SELECT patient_id, system, code, vital_sign, observation_id, effective_at, value_numeric, unit,
       n_readings
FROM ranked WHERE rn = 1
