-- Codes that patients have together, from all pairs of codes of each patient.
WITH people AS (
    SELECT DISTINCT resource_id AS patient_id FROM staged_resources WHERE resource_type = 'Patient'
), coded AS (
    SELECT regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           unnest(json_extract_string(resource, '$.code.coding[*].code')) AS code,
           TRY_CAST(coalesce(json_extract_string(resource, '$.onsetDateTime'),
                             json_extract_string(resource, '$.recordedDate')) AS TIMESTAMPTZ) AS seen_at
    FROM staged_resources
    WHERE resource_type = 'Condition'
), firsts AS (
    SELECT patient_id, code, min(seen_at) AS seen_at
    FROM coded JOIN people USING (patient_id)
    WHERE code <> ''
    GROUP BY patient_id, code
), n AS (
    SELECT code, count(*) AS n FROM firsts GROUP BY code
)
SELECT a.code AS code_a, b.code AS code_b, any_value(na.n) AS n_a, any_value(nb.n) AS n_b, count(*) AS n_both,
       count(*) * (SELECT count(*) FROM people) / CAST(any_value(na.n) * any_value(nb.n) AS DOUBLE) AS lift,
       count(*) FILTER (WHERE a.seen_at < b.seen_at) AS n_a_first, count(*) FILTER (WHERE b.seen_at < a.seen_at) AS n_b_first
FROM firsts a JOIN firsts b ON a.patient_id = b.patient_id AND a.code < b.code
JOIN n na ON na.code = a.code JOIN n nb ON nb.code = b.code
GROUP BY a.code, b.code
