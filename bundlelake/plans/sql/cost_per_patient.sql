-- Claim count and summed total per patient.
SELECT regexp_extract(json_extract_string(resource, '$.patient.reference'), '([^/:|]*)$', 1) AS patient_id,
       count(*) AS n_claims,
       sum(TRY_CAST(json_extract(resource, '$.total.value') AS DOUBLE)) AS total_cost
FROM staged_resources
WHERE resource_type = 'Claim'
  AND json_extract_string(resource, '$.patient.reference') IS NOT NULL
GROUP BY 1
