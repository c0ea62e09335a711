-- Staged rows with their raw table and id column.
SELECT s.id, s.resource_type, s.resource_id, r.table_name, r.id_column
FROM staged_resources s
JOIN resource_routes r ON s.resource_type = r.resource_type
