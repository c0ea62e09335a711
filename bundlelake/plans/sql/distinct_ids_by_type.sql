-- Distinct non-empty ids per non-empty resource type in the landed files.
WITH e AS (
    SELECT json_extract_string(body, '$.entry[' || pos || '].resource.resourceType') AS resource_type,
           json_extract_string(body, '$.entry[' || pos || '].resource.id') AS resource_id
    FROM (
        SELECT body, unnest(range(coalesce(json_array_length(body, '$.entry'), 0)::BIGINT)) AS pos
        FROM bundle_files
        WHERE json_valid(body) AND json_type(body, '$.entry') = 'ARRAY'
    )
)
SELECT resource_type, count(DISTINCT nullif(resource_id, '')) AS n_ids
FROM e
WHERE coalesce(resource_type, '') <> ''
GROUP BY resource_type
