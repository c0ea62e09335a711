-- Organization table from the directory files, first copy of each id.
WITH entries AS (
    SELECT file_path, pos, json_extract(body, '$.entry[' || pos || '].resource') AS r
    FROM (
        SELECT file_path, body, unnest(range(coalesce(json_array_length(body, '$.entry'), 0)::BIGINT)) AS pos
        FROM directory_files
        WHERE folder IN ('hospitals', 'practitioners') AND json_valid(body)
          AND json_type(body, '$.entry') = 'ARRAY'
    )
), orgs AS (
    SELECT *, json_extract_string(r, '$.id') AS organization_id,
           row_number() OVER (PARTITION BY json_extract_string(r, '$.id') ORDER BY file_path, pos) AS rn
    FROM entries
    WHERE json_extract_string(r, '$.resourceType') = 'Organization'
      AND coalesce(json_extract_string(r, '$.id'), '') <> ''
)
SELECT organization_id,
       json_extract_string(r, '$.name') AS name,
       TRY_CAST(json_extract(r, '$.active') AS BOOLEAN) AS active,
       CASE WHEN json_type(r, '$.type') = 'ARRAY'
            THEN json_extract_string(r, '$.type[0].coding[0].code')
            ELSE json_extract_string(r, '$.type.coding[0].code') END AS type_code,
       file_path,
       r::VARCHAR AS resource
FROM orgs
WHERE rn = 1
