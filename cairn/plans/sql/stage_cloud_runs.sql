-- Latest state of each cloud run, keeping stopped, undeleted runs with a start.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY execution_id
                                 ORDER BY _sdc_batched_at DESC, end_time DESC NULLS LAST) AS rn
    FROM cloud_runs
), kept AS (
    SELECT *,
           TRY_CAST(nullif(start_time, 'N/A') AS TIMESTAMP) AS s,
           TRY_CAST(nullif(end_time, 'N/A') AS TIMESTAMP) AS e
    FROM ranked
    WHERE rn = 1 AND ecs_task_status = 'STOPPED' AND start_time IS NOT NULL AND start_time <> 'N/A'
      AND _sdc_deleted_at IS NULL
)
SELECT execution_id,
       split_part(resource_key, '::', 1) AS tenant_resource_key,
       nullif(split_part(resource_key, '::', 2), '') AS cloud_project_id,
       s AS started_at,
       e AS finished_at,
       CAST(trunc((epoch_us(e) - epoch_us(s)) / 1000) AS BIGINT) AS runtime_ms,
       TRY_CAST(nullif(exit_code, 'N/A') AS BIGINT) AS exit_code,
       command_text, environment_name, job_name,
       replace(schedule_name, '-', '_') AS schedule_name,
       deployment_name
FROM kept
