-- Latest version of every issue and change request, state normalised.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY platform, id ORDER BY updated_at DESC, _sdc_batched_at DESC) AS rn
    FROM repo_items
)
SELECT platform, id AS item_id,
       CASE WHEN type = 'issue' THEN 'issue' ELSE 'change_request' END AS item_type,
       org, repo, number,
       CASE WHEN merged_at IS NOT NULL THEN 'merged'
            WHEN state IN ('open', 'opened') THEN 'open'
            WHEN state = 'closed' THEN 'closed'
            ELSE state END AS state,
       title, html_url,
       author.id AS author_id, author.login AS author_login,
       coalesce(author.type = 'Bot' OR author.login LIKE '%[bot]', false) AS is_bot,
       created_at, updated_at, closed_at, merged_at, comments,
       coalesce(reactions.total_count, 0) AS reactions
FROM ranked
WHERE rn = 1
