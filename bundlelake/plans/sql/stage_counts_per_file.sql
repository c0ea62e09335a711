-- Staged rows per (source file, resource type) and per source file.
SELECT source_file, resource_type, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY source_file) AS file_total
FROM staged_resources
GROUP BY source_file, resource_type
