-- Directory practitioners, first copy of each id.
WITH entries AS (
    SELECT file_path, pos, json_extract(body, '$.entry[' || pos || '].resource') AS r
    FROM (
        SELECT file_path, body, unnest(range(coalesce(json_array_length(body, '$.entry'), 0)::BIGINT)) AS pos
        FROM directory_files
        WHERE folder = 'practitioners' AND json_valid(body) AND json_type(body, '$.entry') = 'ARRAY'
    )
), p AS (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(r, '$.id') ORDER BY file_path, pos) AS rn
    FROM entries
    WHERE json_extract_string(r, '$.resourceType') = 'Practitioner'
      AND coalesce(json_extract_string(r, '$.id'), '') <> ''
)
SELECT json_extract_string(r, '$.id') AS practitioner_id,
       json_extract_string(r, '$.identifier[0].value') AS npi,
       json_extract_string(r, '$.name[0].given[0]') AS first_name,
       json_extract_string(r, '$.name[0].family') AS last_name,
       json_extract_string(r, '$.name[0].prefix[0]') AS prefix,
       json_extract_string(r, '$.gender') AS gender,
       json_extract_string(r, '$.address[0].city') AS city,
       json_extract_string(r, '$.address[0].state') AS state,
       (SELECT json_extract_string(t.value, '$.value')
        FROM json_each(json_extract(r, '$.telecom')) t
        WHERE json_extract_string(t.value, '$.system') = 'email'
        ORDER BY t.key::INTEGER LIMIT 1) AS email
FROM p
WHERE rn = 1
