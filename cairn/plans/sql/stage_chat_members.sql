-- Latest record per member with hashed name and e-mail, mail domain kept.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, _sdc_batched_at DESC) AS rn
    FROM chat_members
), latest AS (
    SELECT *, nullif(lower(trim(profile.email)), '') AS em FROM ranked WHERE rn = 1
)
SELECT id AS member_id, sha256(name) AS name_hash, md5(em) AS email_hash,
       CASE WHEN em IS NOT NULL THEN list_extract(string_split(em, '@'), -1) END AS email_domain,
       profile.title AS title, is_bot, deleted AS is_deleted,
       make_timestamp(updated * 1000000) AS updated_at
FROM latest
