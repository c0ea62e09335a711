-- Supporting info with repeats of the same (sequence, reference) removed, first kept.
WITH s AS (
    SELECT resource_id AS claim_id, pos, json_extract(resource, '$.supportingInfo[' || pos || ']') AS x
    FROM (
        SELECT resource_id, resource, unnest(range(json_array_length(resource, '$.supportingInfo')::BIGINT)) AS pos
        FROM staged_resources
        WHERE resource_type = 'Claim' AND json_type(resource, '$.supportingInfo') = 'ARRAY'
    )
), rows AS (
    SELECT claim_id, pos::INTEGER AS pos, TRY_CAST(json_extract(x, '$.sequence') AS INTEGER) AS sequence,
           json_extract_string(x, '$.valueReference.reference') AS value_reference
    FROM s
)
SELECT claim_id, min(pos) AS pos, sequence, value_reference
FROM rows
WHERE sequence IS NOT NULL
GROUP BY claim_id, sequence, value_reference
