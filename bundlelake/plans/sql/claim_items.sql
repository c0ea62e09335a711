-- One row per line item of each staged claim.
WITH i AS (
    SELECT resource_id AS claim_id, pos,
           json_extract(resource, '$.item[' || pos || ']') AS x
    FROM (
        SELECT resource_id, resource, unnest(range(json_array_length(resource, '$.item')::BIGINT)) AS pos
        FROM staged_resources
        WHERE resource_type = 'Claim' AND json_type(resource, '$.item') = 'ARRAY'
    )
)
SELECT claim_id, pos::INTEGER AS item_pos,
       TRY_CAST(json_extract(x, '$.sequence') AS INTEGER) AS sequence,
       CASE WHEN json_type(x, '$.productOrService') = 'ARRAY'
            THEN json_extract_string(x, '$.productOrService[0].coding[0].code')
            ELSE json_extract_string(x, '$.productOrService.coding[0].code') END AS product_or_service,
       coalesce(json_extract_string(x, '$.productOrService.text'),
                CASE WHEN json_type(x, '$.productOrService') = 'ARRAY'
                     THEN json_extract_string(x, '$.productOrService[0].coding[0].display')
                     ELSE json_extract_string(x, '$.productOrService.coding[0].display') END) AS product_or_service_text,
       CASE WHEN coalesce(json_array_length(x, '$.encounter'), 0) = 0 THEN NULL
            ELSE (SELECT list(regexp_extract(json_extract_string(e.value, '$.reference'), '([^/:|]*)$', 1) ORDER BY e.key::INTEGER)
                  FROM json_each(json_extract(x, '$.encounter')) e) END AS encounter_ids,
       TRY_CAST(json_extract(x, '$.net.value') AS DOUBLE) AS net_value
FROM i
