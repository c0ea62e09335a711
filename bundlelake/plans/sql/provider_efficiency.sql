-- Encounters, distinct patients and linked claim cost per organization.
WITH enc AS (
    SELECT resource_id AS encounter_id,
           regexp_extract(json_extract_string(resource, '$.subject.reference'), '([^/:|]*)$', 1) AS patient_id,
           regexp_extract(json_extract_string(resource, '$.serviceProvider.reference'), '([^/:|]*)$', 1) AS organization_id
    FROM staged_resources WHERE resource_type = 'Encounter'
), claims AS (
    SELECT resource_id AS claim_id, resource,
           TRY_CAST(json_extract(resource, '$.total.value') AS DOUBLE) AS total_value
    FROM staged_resources WHERE resource_type = 'Claim'
), links AS (
    SELECT DISTINCT c.claim_id,
           regexp_extract(json_extract_string(e.value, '$.reference'), '([^/:|]*)$', 1) AS encounter_id
    FROM claims c, json_each(json_extract(c.resource, '$.item')) AS i, json_each(json_extract(i.value, '$.encounter')) AS e
), claim_org AS (
    SELECT DISTINCT l.claim_id, enc.organization_id
    FROM links l JOIN enc ON enc.encounter_id = l.encounter_id
), cost AS (
    SELECT co.organization_id, sum(c.total_value) AS cost
    FROM claim_org co JOIN claims c USING (claim_id)
    GROUP BY co.organization_id
), per_org AS (
    SELECT organization_id, count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients
    FROM enc GROUP BY organization_id
)
SELECT p.organization_id, p.n_encounters, p.n_patients,
       coalesce(c.cost, 0.0) AS total_cost,
       coalesce(c.cost, 0.0) / p.n_encounters AS cost_per_encounter
FROM per_org p LEFT JOIN cost c ON c.organization_id IS NOT DISTINCT FROM p.organization_id
