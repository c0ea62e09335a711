-- Diagnoses on index stays, readmitted against other stays (brute force).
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
), stays AS (
    SELECT a.encounter_id,
           coalesce((SELECT min(b.start_at) FROM inpatient b
                     WHERE b.patient_id = a.patient_id AND b.patient_id IS NOT NULL
                       AND b.encounter_id <> a.encounter_id
                       AND b.start_at >= a.end_at) <= a.end_at + INTERVAL 720 HOUR,
                    false) AS readmitted
    FROM inpatient a
    WHERE a.end_at IS NOT NULL
), cond AS (
    SELECT regexp_extract(json_extract_string(resource, '$.encounter.reference'), '([^/:|]*)$', 1) AS encounter_id,
           resource
    FROM staged_resources
    WHERE resource_type = 'Condition'
), dx AS (
    SELECT cond.encounter_id,
           json_extract_string(c.value, '$.system') AS system,
           json_extract_string(c.value, '$.code') AS code,
           json_extract_string(c.value, '$.display') AS display
    FROM cond, json_each(json_extract(cond.resource, '$.code.coding')) c
    WHERE json_type(json_extract(cond.resource, '$.code.coding')) = 'ARRAY'
), per_stay AS (
    SELECT dx.system, dx.code, dx.encounter_id, min(dx.display) AS display,
           bool_or(stays.readmitted) AS readmitted
    FROM dx JOIN stays ON dx.encounter_id = stays.encounter_id
    WHERE dx.code IS NOT NULL
    GROUP BY dx.system, dx.code, dx.encounter_id
), totals AS (
    SELECT count(*) FILTER (WHERE readmitted) AS n_r, count(*) FILTER (WHERE NOT readmitted) AS n_o
    FROM stays
), per_code AS (
    SELECT system, code, min(display) AS display,
           count(*) FILTER (WHERE readmitted) AS n_readmitted_stays,
           count(*) FILTER (WHERE NOT readmitted) AS n_other_stays
    FROM per_stay GROUP BY system, code
)
SELECT system, code, display, n_readmitted_stays, n_other_stays,
       CASE WHEN n_r > 0 THEN n_readmitted_stays / n_r END AS readmitted_share,
       CASE WHEN n_o > 0 THEN n_other_stays / n_o END AS other_share,
       CASE WHEN n_o > 0 AND n_other_stays > 0 AND n_r > 0
            THEN (n_readmitted_stays / n_r) / (n_other_stays / n_o) END AS lift
FROM per_code, totals
