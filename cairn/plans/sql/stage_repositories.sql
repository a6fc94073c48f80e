-- Latest record per repository with its README decoded from base64 as UTF-8 (NULL when either step fails).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY platform, id ORDER BY _sdc_batched_at DESC, updated_at DESC) AS rn
    FROM repositories
), decoded AS (
    SELECT *, TRY(from_base64(regexp_replace(readme, '\s', '', 'g'))) AS raw_readme FROM ranked WHERE rn = 1
)
SELECT platform, id, name, full_name, html_url, description, homepage, fork, archived, disabled, visibility, size,
       stargazers_count, forks_count, open_issues_count, created_at, updated_at, pushed_at,
       TRY(decode(raw_readme)) AS readme_text,
       CASE WHEN TRY(decode(raw_readme)) IS NOT NULL THEN octet_length(raw_readme) END AS readme_bytes
FROM decoded
