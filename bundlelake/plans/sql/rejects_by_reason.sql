-- Set-aside counts per reason, all seven reasons listed.
WITH rejects AS (
WITH files AS (
    SELECT file_path, body, json_valid(body) AS ok FROM bundle_files
), entries AS (
    SELECT file_path, pos::INTEGER AS pos,
           json_extract(body, '$.entry[' || pos || '].resource') AS r
    FROM (
        SELECT file_path, body, unnest(range(json_array_length(body, '$.entry')::BIGINT)) AS pos
        FROM files
        WHERE ok AND json_type(body, '$.entry') = 'ARRAY'
    )
), typed AS (
    SELECT file_path, pos, r,
           json_extract_string(r, '$.resourceType') AS resource_type,
           json_extract_string(r, '$.id') AS resource_id
    FROM entries
), first_reason AS (
    SELECT t.*,
           CASE WHEN r IS NULL OR json_type(r) = 'NULL' THEN 'missing_resource'
                WHEN coalesce(resource_type, '') = '' THEN 'missing_type'
                WHEN coalesce(resource_id, '') = '' THEN 'missing_id'
                WHEN resource_type NOT IN (SELECT resource_type FROM resource_routes) THEN 'unsupported_type'
           END AS reason0
    FROM typed t
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY file_path, pos) AS rn
    FROM first_reason WHERE reason0 IS NULL
)
SELECT file_path, NULL::INTEGER AS pos, NULL AS resource_type, NULL AS resource_id, 'malformed_json' AS reason
FROM files WHERE NOT ok
UNION ALL
SELECT file_path, NULL, NULL, NULL, 'no_entry'
FROM files WHERE ok AND coalesce(json_type(body, '$.entry'), '') <> 'ARRAY'
UNION ALL
SELECT file_path, pos, resource_type, resource_id, reason0 FROM first_reason WHERE reason0 IS NOT NULL
UNION ALL
SELECT file_path, pos, resource_type, resource_id, 'duplicate_id'
FROM ranked
WHERE rn > 1 OR (resource_type, resource_id) IN (SELECT (resource_type, resource_id) FROM staged_resources)
), reasons AS (
    SELECT unnest(['malformed_json', 'no_entry', 'missing_resource', 'missing_type',
                   'missing_id', 'unsupported_type', 'duplicate_id']) AS reason
)
SELECT r.reason, count(x.reason) AS n
FROM reasons r LEFT JOIN rejects x ON x.reason = r.reason
GROUP BY r.reason
