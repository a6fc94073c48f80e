-- Records changed at or after the default start of the incremental read.
SELECT * FROM repo_items WHERE updated_at >= TIMESTAMP '2024-10-01 00:00:00'
