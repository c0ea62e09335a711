-- Staged rows per routed resource type, zero-filled.
SELECT r.resource_type, r.table_name, count(s.resource_type) AS n
FROM resource_routes r
LEFT JOIN staged_resources s ON s.resource_type = r.resource_type
GROUP BY r.resource_type, r.table_name
