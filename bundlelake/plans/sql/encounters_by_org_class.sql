-- Top 50 (organization name, encounter class) groups of staged encounters.
WITH dir AS (
    SELECT file_path, body
    FROM directory_files
    WHERE folder IN ('hospitals', 'practitioners') AND json_valid(body)
), entries AS (
    SELECT file_path, pos, json_extract(body, '$.entry[' || pos || '].resource') AS r
    FROM (
        SELECT file_path, body,
               unnest(range(coalesce(json_array_length(json_extract(body, '$.entry')), 0)::BIGINT)) AS pos
        FROM dir
    )
), orgs AS (
    SELECT json_extract_string(r, '$.id') AS organization_id,
           json_extract_string(r, '$.name') AS organization_name,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.id') ORDER BY file_path, pos) AS rn
    FROM entries
    WHERE json_extract_string(r, '$.resourceType') = 'Organization'
      AND coalesce(json_extract_string(r, '$.id'), '') <> ''
), enc AS (
    SELECT json_extract_string(resource, '$.class.code') AS encounter_class,
           regexp_extract(json_extract_string(resource, '$.serviceProvider.reference'), '([^/:|]*)$', 1) AS organization_id
    FROM staged_resources
    WHERE resource_type = 'Encounter'
)
SELECT o.organization_name, e.encounter_class, count(*) AS encounter_count
FROM enc e LEFT JOIN (SELECT * FROM orgs WHERE rn = 1) o USING (organization_id)
GROUP BY 1, 2
ORDER BY encounter_count DESC, organization_name ASC NULLS LAST, encounter_class ASC NULLS LAST
LIMIT 50
