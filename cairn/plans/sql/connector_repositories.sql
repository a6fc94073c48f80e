-- Connector repositories of both hosts from the latest repository records, typed by name.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY platform, id ORDER BY _sdc_batched_at DESC, updated_at DESC) AS rn
        FROM repositories) WHERE rn = 1
)
SELECT platform, id AS repo_id, full_name, name,
       CASE WHEN name LIKE 'tap-%' THEN 'extractor' ELSE 'loader' END AS connector_type,
       html_url AS repo_url, stargazers_count AS stars, forks_count AS forks, open_issues_count AS open_issues,
       fork AS is_fork, archived AS is_archived, created_at, pushed_at
FROM latest
WHERE name LIKE 'tap-%' OR name LIKE 'target-%'
