-- Diagnostic report to observation bridge.
WITH r AS (
    SELECT resource_id AS diagnostic_report_id, resource,
           unnest(range(coalesce(json_array_length(resource, '$.result'), 0)::BIGINT)) AS result_pos
    FROM staged_resources
    WHERE resource_type = 'DiagnosticReport' AND json_type(resource, '$.result') = 'ARRAY'
)
SELECT diagnostic_report_id, result_pos::INTEGER AS result_pos,
       regexp_extract(json_extract_string(resource, '$.result[' || result_pos || '].reference'), '([^/:|]*)$', 1) AS observation_id
FROM r
WHERE coalesce(json_extract_string(resource, '$.result[' || result_pos || '].reference'), '') <> ''
