-- Current schedules of each live deployment, one row per normalised schedule name.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY resource_key, deployment_name
                                 ORDER BY _sdc_batched_at DESC, last_deployed_timestamp DESC NULLS LAST) AS rn
    FROM cloud_deployments
), exploded AS (
    SELECT resource_key, deployment_name, environment_name, last_deployed_timestamp, unnest(schedules) AS s
    FROM ranked
    WHERE rn = 1 AND _sdc_deleted_at IS NULL
), named AS (
    SELECT split_part(resource_key, '::', 1) AS t,
           nullif(split_part(resource_key, '::', 2), '') AS p,
           deployment_name, environment_name, last_deployed_timestamp,
           replace(s.schedule_name, '-', '_') AS sn, s."interval" AS iv, s.enabled AS en
    FROM exploded
)
SELECT md5(coalesce(t, '') || '-' || coalesce(p, '') || '-' || coalesce(deployment_name, '') || '-' || coalesce(sn, ''))
           AS schedule_key,
       t AS tenant_resource_key, p AS cloud_project_id, deployment_name,
       max(environment_name) AS environment_name, sn AS schedule_name, max(iv) AS "interval",
       bool_or(en) AS is_enabled, max(last_deployed_timestamp) AS last_deployed_at
FROM named
GROUP BY t, p, deployment_name, sn
