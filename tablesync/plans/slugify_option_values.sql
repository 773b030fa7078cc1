-- Slug of every distinct option value.
WITH v AS (SELECT DISTINCT unnest(map_values(options)) AS value FROM sync_params)
SELECT value, trim(regexp_replace(lower(value), '[^a-z0-9]+', '_', 'g'), '_') AS slug FROM v WHERE value IS NOT NULL
