-- Curated care teams.
SELECT resource_id AS care_team_id,
       json_extract_string(resource, '$.status') AS status,
       json_extract_string(resource, '$.name') AS name,
       regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
       regexp_extract(json_extract_string(resource, '$.encounter.reference'), '([^/:|]*)$', 1) AS encounter_id,
       TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS period_start,
       TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS period_end,
       regexp_extract(json_extract_string(resource, '$.managingOrganization[0].reference'), '([^/:|]*)$', 1) AS managing_org_id
FROM staged_resources
WHERE resource_type = 'CareTeam'
