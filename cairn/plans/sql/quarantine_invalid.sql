-- Landed rows failing validation, with the first failing reason; repeats kept.
WITH checked AS (
    SELECT event_id, uploaded_at,
           CASE WHEN TRY_CAST(nullif(derived_tstamp, '') AS TIMESTAMP) IS NULL THEN 'invalid_timestamp'
                WHEN contexts IS NOT NULL AND contexts <> '' AND NOT json_valid(contexts) THEN 'invalid_contexts'
                WHEN unstruct_event IS NOT NULL AND unstruct_event <> '' AND NOT json_valid(unstruct_event)
                    THEN 'invalid_payload'
           END AS reason
    FROM raw_events
)
SELECT 'raw_events' AS source_table, event_id, uploaded_at, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'bad_events', CAST(NULL AS VARCHAR), uploaded_at, 'invalid_dead_letter' FROM bad_events
WHERE NOT json_valid(jsontext)
