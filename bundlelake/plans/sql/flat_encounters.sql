-- One tidy row per staged Encounter.
SELECT resource_id AS encounter_id,
       json_extract_string(resource, '$.subject.reference') AS patient_ref,
       regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
       json_extract_string(resource, '$.status') AS status,
       json_extract_string(resource, '$.class.code') AS encounter_class,
       CASE WHEN json_type(resource, '$.type') = 'ARRAY'
            THEN json_extract_string(resource, '$.type[0].coding[0].code')
            ELSE json_extract_string(resource, '$.type.coding[0].code') END AS code,
       CASE WHEN json_type(resource, '$.type') = 'ARRAY'
            THEN json_extract_string(resource, '$.type[0].coding[0].display')
            ELSE json_extract_string(resource, '$.type.coding[0].display') END AS description,
       TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS start_date_time,
       TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS end_date_time
FROM staged_resources
WHERE resource_type = 'Encounter'
