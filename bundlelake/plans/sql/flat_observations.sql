-- One tidy row per staged Observation.
SELECT resource_id AS observation_id,
       CASE WHEN json_type(resource, '$.code') = 'ARRAY'
            THEN json_extract_string(resource, '$.code[0].coding[0].code')
            ELSE json_extract_string(resource, '$.code.coding[0].code') END AS code,
       CASE WHEN json_type(resource, '$.code') = 'ARRAY'
            THEN json_extract_string(resource, '$.code[0].coding[0].system')
            ELSE json_extract_string(resource, '$.code.coding[0].system') END AS system,
       CASE WHEN json_type(resource, '$.code') = 'ARRAY'
            THEN json_extract_string(resource, '$.code[0].coding[0].display')
            ELSE json_extract_string(resource, '$.code.coding[0].display') END AS description,
       json_extract_string(resource, '$.subject.reference') AS patient_ref,
       json_extract_string(resource, '$.encounter.reference') AS encounter_ref
FROM staged_resources
WHERE resource_type = 'Observation'
