-- Daily command counts: newest load per natural key, without unlabelled rows.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ga_date, ga_eventcategory, ga_eventaction, ga_eventlabel
        ORDER BY _sdc_batched_at DESC, ga_totalevents DESC) AS rn
    FROM daily_counts
    WHERE ga_eventlabel <> '(not set)'
)
SELECT md5(ga_date || '-' || ga_eventcategory || '-' || ga_eventaction || '-' || ga_eventlabel) AS event_key,
       CAST(try_strptime(ga_date, '%Y%m%d') AS DATE) AS event_date,
       ga_eventcategory AS command_category,
       ga_eventaction AS command,
       ga_eventlabel AS project_id,
       ga_totalevents AS event_count,
       _sdc_batched_at AS batched_at
FROM ranked
WHERE rn = 1
