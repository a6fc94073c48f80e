-- Public values and their SHA-256 hashes, from every catalog load plus the fixed lists.
WITH keyed AS (
    SELECT name, unnest(json_keys(commands)) AS k FROM plugin_catalog WHERE json_valid(commands)
), vals AS (
    SELECT 'plugin_name' AS category, name AS value FROM plugin_catalog
    UNION ALL SELECT 'namespace', namespace FROM plugin_catalog
    UNION ALL SELECT 'executable', executable FROM plugin_catalog
    UNION ALL SELECT 'pip_url', pip_url FROM plugin_catalog
    UNION ALL SELECT 'variant', variant FROM plugin_catalog
    UNION ALL SELECT 'command', k FROM keyed
    UNION ALL SELECT 'command', name || ':' || k FROM keyed
    UNION ALL SELECT 'environment', unnest(['dev', 'prod', 'staging', 'test', 'ci'])
    UNION ALL SELECT 'runtime_error', unnest(['Extractor failed', 'Loader failed', 'Mappers failed'])
)
SELECT DISTINCT sha256(value) AS hash_value, category, value
FROM vals
WHERE value IS NOT NULL AND value <> ''
