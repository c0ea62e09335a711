-- Every telecom contact of every staged patient.
WITH t AS (
    SELECT resource_id AS patient_id, resource,
           unnest(range(json_array_length(resource, '$.telecom')::BIGINT)) AS pos
    FROM staged_resources
    WHERE resource_type = 'Patient' AND json_type(resource, '$.telecom') = 'ARRAY'
)
SELECT patient_id, pos::INTEGER AS telecom_pos,
       json_extract_string(resource, '$.telecom[' || pos || '].system') AS system,
       json_extract_string(resource, '$.telecom[' || pos || '].value') AS value,
       json_extract_string(resource, '$.telecom[' || pos || '].use') AS use,
       CASE WHEN json_type(resource, '$.telecom[' || pos || '].extension') IS NULL
              OR json_type(resource, '$.telecom[' || pos || '].extension') = 'NULL' THEN NULL
            ELSE json_extract(resource, '$.telecom[' || pos || '].extension')::VARCHAR END AS extension
FROM t
