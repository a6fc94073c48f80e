-- Final keyed table after applying the load batches in order: each id keeps its row from the latest batch.
SELECT id, name, real_name, deleted, is_bot, profile, updated, _sdc_batched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY _sdc_batched_at DESC, updated DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM chat_members
)
WHERE rn = 1
