-- Messages and replies de-duplicated across both feeds; the newest load wins, ties to the threads feed.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id, ts
                                 ORDER BY _sdc_batched_at DESC, CASE WHEN feed = 'threads' THEN 0 ELSE 1 END) AS rn
    FROM chat_messages
)
SELECT md5(channel_id || '-' || ts) AS message_key,
       channel_id, ts,
       make_timestamp(CAST(round(CAST(ts AS DECIMAL(20, 6)) * 1000000) AS BIGINT)) AS message_at,
       "user" AS user_id, bot_id, subtype, text, thread_ts,
       coalesce(thread_ts IS NOT NULL AND thread_ts <> ts, false) AS is_reply,
       (bot_id IS NOT NULL OR coalesce(subtype = 'bot_message', false)) AS is_bot
FROM ranked
WHERE rn = 1
