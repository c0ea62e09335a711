-- Encounter fact with primary diagnosis and claimed cost.
WITH enc AS (
    SELECT resource_id AS encounter_id,
           regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           regexp_extract(json_extract_string(resource, '$.serviceProvider.reference'), '([^/:|]*)$', 1) AS organization_id,
           regexp_extract(json_extract_string(resource, '$.participant[0].individual.reference'), '([^/:|]*)$', 1) AS practitioner_npi,
           json_extract_string(resource, '$.class.code') AS encounter_class,
           TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_date_time,
           TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS end_date_time
    FROM staged_resources WHERE resource_type = 'Encounter'
), cond AS (
    SELECT resource_id AS condition_id,
           regexp_extract(json_extract_string(resource, '$.encounter.reference'), '([^/:|]*)$', 1) AS encounter_id,
           TRY_CAST(json_extract_string(resource, '$.onsetDateTime') AS TIMESTAMPTZ) AS onset,
           CASE WHEN json_type(resource, '$.code') = 'ARRAY'
                THEN json_extract_string(resource, '$.code[0].coding[0].code')
                ELSE json_extract_string(resource, '$.code.coding[0].code') END AS code
    FROM staged_resources WHERE resource_type = 'Condition'
), per_enc AS (
    SELECT encounter_id, count(*) AS n_conditions,
           arg_min(code, (onset IS NULL, onset, condition_id)) AS primary_diagnosis_code
    FROM cond WHERE encounter_id IS NOT NULL GROUP BY encounter_id
), claims AS (
    SELECT resource_id AS claim_id, resource,
           TRY_CAST(json_extract(resource, '$.total.value') AS DOUBLE) AS total_value
    FROM staged_resources WHERE resource_type = 'Claim'
), links AS (
    SELECT DISTINCT c.claim_id, c.total_value,
           regexp_extract(json_extract_string(e.value, '$.reference'), '([^/:|]*)$', 1) AS encounter_id
    FROM claims c, json_each(json_extract(c.resource, '$.item')) AS i, json_each(json_extract(i.value, '$.encounter')) AS e
), cost AS (
    SELECT encounter_id, sum(total_value) AS claim_cost FROM links GROUP BY encounter_id
)
SELECT e.encounter_id, e.patient_id, e.organization_id, e.practitioner_npi, e.encounter_class,
       e.start_date_time, e.end_date_time, p.primary_diagnosis_code,
       coalesce(p.n_conditions, 0) AS n_conditions, c.claim_cost,
       (epoch_us(e.end_date_time) - epoch_us(e.start_date_time)) / 3600000000.0 AS length_hours
FROM enc e LEFT JOIN per_enc p USING (encounter_id) LEFT JOIN cost c USING (encounter_id)
