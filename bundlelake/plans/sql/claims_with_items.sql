-- Claims with at least one line item.
SELECT resource_id AS claim_id,
       regexp_extract(json_extract_string(resource, '$.patient.reference'), '([^/:|]*)$', 1) AS patient_id,
       json_array_length(resource, '$.item')::INTEGER AS n_items
FROM staged_resources
WHERE resource_type = 'Claim'
  AND json_type(resource, '$.item') = 'ARRAY'
  AND json_array_length(resource, '$.item') > 0
