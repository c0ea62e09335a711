-- What was known at the end of each inpatient stay; every count looks at all resources of the patient.
WITH r AS (
    SELECT resource_type, resource_id, resource, json_extract_string(resource, '$.status') AS status,
           regexp_extract(coalesce(json_extract_string(resource, '$.subject.reference'),
                                   json_extract_string(resource, '$.patient.reference')), '([^/:|]*)$', 1) AS patient_id
    FROM staged_resources
), enc AS (
    SELECT resource_id AS encounter_id, patient_id,
           json_extract_string(resource, '$.class.code')
               IN (SELECT code FROM value_sets WHERE set_name = 'inpatient_classes') AS inpatient,
           TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_at,
           TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS end_at
    FROM r
    WHERE resource_type = 'Encounter' AND status IS DISTINCT FROM 'entered-in-error'
), stays AS (
    SELECT encounter_id, patient_id, start_at, end_at AS discharge_at FROM enc
    WHERE inpatient AND start_at IS NOT NULL AND end_at IS NOT NULL
), dated AS (
    SELECT patient_id, resource_id, resource_type, resource,
           coalesce(json_extract_string(resource, '$.code.coding[0].code'),
                    json_extract_string(resource, '$.code[0].coding[0].code'),
                    json_extract_string(resource, '$.medicationCodeableConcept.coding[0].code'),
                    json_extract_string(resource, '$.medicationCodeableConcept[0].coding[0].code')) AS code,
           TRY_CAST(CASE resource_type
               WHEN 'Condition' THEN coalesce(json_extract_string(resource, '$.onsetDateTime'),
                                              json_extract_string(resource, '$.recordedDate'))
               WHEN 'MedicationRequest' THEN json_extract_string(resource, '$.authoredOn')
               WHEN 'Claim' THEN json_extract_string(resource, '$.created')
               WHEN 'Observation' THEN json_extract_string(resource, '$.effectiveDateTime') END AS TIMESTAMPTZ) AS seen_at,
           TRY_CAST(json_extract_string(resource, '$.valueQuantity.value') AS DOUBLE) AS value,
           TRY_CAST(json_extract_string(resource, '$.total.value') AS DOUBLE) AS total
    FROM r
    WHERE status IS DISTINCT FROM 'entered-in-error'
), known AS (
    SELECT s.encounter_id, d.* FROM stays s JOIN dated d ON d.patient_id = s.patient_id AND d.seen_at < s.discharge_at
), last_value AS (
    SELECT encounter_id, code, arg_max(value, (seen_at, resource_id)) AS value
    FROM known
    WHERE resource_type = 'Observation' AND code IS NOT NULL AND value IS NOT NULL
    GROUP BY encounter_id, code
), person AS (
    SELECT resource_id AS patient_id, nullif(lower(trim(json_extract_string(resource, '$.gender'))), '') AS gender,
           CASE WHEN regexp_full_match(json_extract_string(resource, '$.birthDate'), '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(json_extract_string(resource, '$.birthDate') AS DATE) END AS born
    FROM r
    WHERE resource_type = 'Patient'
)
SELECT s.encounter_id, s.patient_id, s.discharge_at,
       year(s.discharge_at) - year(p.born)
           - CAST(strftime(s.discharge_at, '%m%d') < strftime(p.born, '%m%d') AS INT) AS age,
       p.gender, (epoch_us(s.discharge_at) - epoch_us(s.start_at)) / 3600000000.0 AS length_hours,
       (SELECT count(*) FROM enc e WHERE e.patient_id = s.patient_id AND e.start_at < s.start_at
           AND e.start_at < s.discharge_at AND e.start_at >= s.start_at - INTERVAL 365 DAY) AS n_encounters_year,
       (SELECT count(*) FROM enc e WHERE e.patient_id = s.patient_id AND e.start_at < s.start_at
           AND e.start_at < s.discharge_at AND e.inpatient) AS n_stays_before,
       coalesce((SELECT list_sort(list(DISTINCT code)) FROM known k WHERE k.encounter_id = s.encounter_id
           AND resource_type = 'Condition' AND code IS NOT NULL), []) AS condition_codes,
       coalesce((SELECT list_sort(list(DISTINCT code)) FROM known k WHERE k.encounter_id = s.encounter_id
           AND resource_type = 'MedicationRequest' AND code IS NOT NULL), []) AS medication_codes,
       coalesce((SELECT sum(total) FROM known k WHERE k.encounter_id = s.encounter_id
           AND resource_type = 'Claim'), 0) AS claimed_before,
       coalesce((SELECT list(row(code, value) ORDER BY code) FROM last_value l
           WHERE l.encounter_id = s.encounter_id), []) AS last_values,
       EXISTS (SELECT 1 FROM enc n WHERE n.inpatient AND n.patient_id = s.patient_id AND n.encounter_id <> s.encounter_id
           AND n.start_at >= s.discharge_at AND n.start_at <= s.discharge_at + INTERVAL 720 HOUR) AS readmitted
FROM stays s LEFT JOIN person p USING (patient_id)
