-- One tidy row per staged Condition.
SELECT resource_id AS condition_id,
       json_extract_string(resource, '$.subject.reference') AS patient_ref,
       json_extract_string(resource, '$.encounter.reference') AS encounter_ref,
       CASE WHEN json_type(resource, '$.code') = 'ARRAY'
            THEN json_extract_string(resource, '$.code[0].coding[0].code')
            ELSE json_extract_string(resource, '$.code.coding[0].code') END AS code,
       CASE WHEN json_type(resource, '$.code') = 'ARRAY'
            THEN json_extract_string(resource, '$.code[0].coding[0].display')
            ELSE json_extract_string(resource, '$.code.coding[0].display') END AS description,
       CASE WHEN json_type(resource, '$.category') = 'ARRAY'
            THEN json_extract_string(resource, '$.category[0].coding[0].code')
            ELSE json_extract_string(resource, '$.category.coding[0].code') END AS category,
       TRY_CAST(json_extract_string(resource, '$.onsetDateTime') AS TIMESTAMPTZ) AS onset_date,
       json_extract_string(resource, '$.clinicalStatus.coding[0].code') AS clinical_status,
       resource
FROM staged_resources
WHERE resource_type = 'Condition'
