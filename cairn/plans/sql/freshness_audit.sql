-- Newest load time and row count of every landed table.
SELECT 'raw_events' AS table_name, max(uploaded_at) AS newest_loaded_at, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'bad_events', max(uploaded_at), count(*) FROM bad_events
UNION ALL SELECT 'daily_counts', max(_sdc_batched_at), count(*) FROM daily_counts
UNION ALL SELECT 'cloud_runs', max(_sdc_batched_at), count(*) FROM cloud_runs
UNION ALL SELECT 'cloud_deployments', max(_sdc_batched_at), count(*) FROM cloud_deployments
UNION ALL SELECT 'cloud_tenants', max(_sdc_batched_at), count(*) FROM cloud_tenants
UNION ALL SELECT 'repo_items', max(_sdc_batched_at), count(*) FROM repo_items
UNION ALL SELECT 'repositories', max(_sdc_batched_at), count(*) FROM repositories
UNION ALL SELECT 'chat_messages', max(_sdc_batched_at), count(*) FROM chat_messages
UNION ALL SELECT 'chat_members', max(_sdc_batched_at), count(*) FROM chat_members
UNION ALL SELECT 'plugin_catalog', max(_sdc_batched_at), count(*) FROM plugin_catalog
UNION ALL SELECT 'ip_feed', max(loaded_at), count(*) FROM ip_feed
