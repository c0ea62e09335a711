-- Share of staged patients with each chronic condition.
WITH vs AS (
    SELECT DISTINCT system, code, first(display) OVER (PARTITION BY system, code) AS display
    FROM value_sets WHERE set_name = 'chronic_conditions'
), codings AS (
    SELECT regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           json_extract_string(c.value, '$.system') AS system,
           json_extract_string(c.value, '$.code') AS code
    FROM staged_resources, json_each(json_extract(resource, '$.code.coding')) AS c
    WHERE resource_type = 'Condition'
), total AS (
    SELECT count(DISTINCT resource_id) AS n_total FROM staged_resources WHERE resource_type = 'Patient'
)
SELECT vs.code, vs.display,
       count(DISTINCT codings.patient_id) AS n_patients,
       total.n_total,
       count(DISTINCT codings.patient_id) / total.n_total AS prevalence
FROM vs
LEFT JOIN codings ON codings.system = vs.system AND codings.code = vs.code
CROSS JOIN total
GROUP BY vs.code, vs.display, total.n_total
