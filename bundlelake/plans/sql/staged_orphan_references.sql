-- References per referring type and field, and how many name no known id (brute force).
WITH staged AS (
    SELECT resource_type, resource_id, resource FROM staged_resources WHERE json_valid(resource)
), refs AS (
    SELECT resource_type, f.field,
           json_extract_string(resource, '$.' || f.field || '.reference') AS reference
    FROM staged,
         (VALUES ('subject'), ('patient'), ('encounter'), ('context'), ('serviceProvider'),
                 ('provider'), ('requester')) AS f(field)
), dir_entries AS (
    SELECT e.value -> '$.resource' AS resource
    FROM directory_files d, json_each(d.body, '$.entry') e
    WHERE json_valid(d.body) AND d.folder IN ('hospitals', 'practitioners')
      AND json_type(d.body, '$.entry') = 'ARRAY'
), targets AS (
    SELECT resource_id AS target_id FROM staged
    UNION
    SELECT json_extract_string(resource, '$.id') FROM dir_entries
    UNION
    SELECT json_extract_string(i.value, '$.value')
    FROM dir_entries, json_each(resource, '$.identifier') i
    WHERE json_type(resource, '$.identifier') = 'ARRAY'
), known AS (
    SELECT DISTINCT target_id FROM targets WHERE target_id IS NOT NULL AND target_id <> ''
)
SELECT r.resource_type, r.field, count(*) AS n_references,
       count(*) FILTER (WHERE k.target_id IS NULL) AS n_unresolved,
       count(*) FILTER (WHERE k.target_id IS NULL) / count(*) AS unresolved_share
FROM refs r
LEFT JOIN known k ON k.target_id = regexp_extract(r.reference, '([^/:|]*)$', 1)
WHERE r.reference IS NOT NULL
GROUP BY r.resource_type, r.field
