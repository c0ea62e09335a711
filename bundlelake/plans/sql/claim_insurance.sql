-- One row per insurance entry of each staged claim.
WITH i AS (
    SELECT resource_id AS claim_id, pos, json_extract(resource, '$.insurance[' || pos || ']') AS x
    FROM (
        SELECT resource_id, resource, unnest(range(json_array_length(resource, '$.insurance')::BIGINT)) AS pos
        FROM staged_resources
        WHERE resource_type = 'Claim' AND json_type(resource, '$.insurance') = 'ARRAY'
    )
)
SELECT claim_id, pos::INTEGER AS insurance_pos,
       TRY_CAST(json_extract(x, '$.sequence') AS INTEGER) AS sequence,
       TRY_CAST(json_extract(x, '$.focal') AS BOOLEAN) AS focal,
       CASE WHEN coalesce(json_extract_string(x, '$.coverage.reference'), '') <> ''
            THEN json_extract_string(x, '$.coverage.reference')
            ELSE json_extract_string(x, '$.coverage.display') END AS coverage
FROM i
