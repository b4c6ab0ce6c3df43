SELECT 1 AS phase, table_name AS name, row_count FROM source_readiness
UNION ALL SELECT 2, 'eda_summary', count(*) FROM eda_summary
UNION ALL SELECT 2, 'quality_audit', count(*) FROM quality_audit
UNION ALL SELECT 3, view_name, clean_rows FROM publish_clean_views
UNION ALL SELECT 3, 'feature_store', count(*) FROM feature_store
UNION ALL SELECT 3, 'feature_store_export', count(*) FROM feature_store_export
