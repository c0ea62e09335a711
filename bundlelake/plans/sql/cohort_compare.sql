-- Patients with condition 44054006 against all other staged patients.
WITH patients AS (
    SELECT DISTINCT resource_id AS patient_id FROM staged_resources WHERE resource_type = 'Patient'
), cohort AS (
    SELECT DISTINCT regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id
    FROM staged_resources, json_each(json_extract(resource, '$.code.coding')) AS c
    WHERE resource_type = 'Condition' AND json_extract_string(c.value, '$.code') = '44054006'
), enc AS (
    SELECT regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           count(*) AS n_enc,
           count(*) FILTER (WHERE json_extract_string(resource, '$.class.code') IN
                 (SELECT code FROM value_sets WHERE set_name = 'inpatient_classes')) AS n_inp
    FROM staged_resources WHERE resource_type = 'Encounter' GROUP BY 1
), cost AS (
    SELECT regexp_extract(json_extract_string(resource, '$.patient.reference'), '([^/:|]*)$', 1) AS patient_id,
           sum(TRY_CAST(json_extract(resource, '$.total.value') AS DOUBLE)) AS cost
    FROM staged_resources WHERE resource_type = 'Claim' GROUP BY 1
), people AS (
    SELECT p.patient_id IN (SELECT patient_id FROM cohort) AS in_cohort,
           coalesce(e.n_enc, 0) AS n_enc, coalesce(e.n_inp, 0) AS n_inp, coalesce(c.cost, 0.0) AS cost
    FROM patients p LEFT JOIN enc e USING (patient_id) LEFT JOIN cost c USING (patient_id)
), both_rows AS (SELECT unnest([true, false]) AS in_cohort)
SELECT b.in_cohort, count(p.in_cohort) AS n_patients, avg(p.n_enc) AS avg_encounters,
       sum(p.n_inp) / nullif(sum(p.n_enc), 0) AS inpatient_share, avg(p.cost) AS avg_cost
FROM both_rows b LEFT JOIN people p ON p.in_cohort = b.in_cohort
GROUP BY b.in_cohort
