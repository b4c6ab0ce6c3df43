WITH entries (audit_type, table_name, column_name, data_type, is_nullable, count, details) AS (
    SELECT 'schema', table_name, column_name, data_type, 'YES', NULL, 'column inventory'
    FROM column_profile
    UNION ALL
    SELECT DISTINCT 'row_count', table_name, '*', 'bigint', 'NO', row_count, 'baseline before joins'
    FROM column_profile
    UNION ALL
    SELECT 'missing', table_name, column_name, data_type, 'YES', null_count, 'SQL NULL values'
    FROM column_profile
    WHERE null_count > 0
    UNION ALL
    SELECT
        'blank_text', table_name, column_name, data_type, 'YES', blank_count,
        'empty or whitespace-only values'
    FROM column_profile
    WHERE blank_count > 0
    UNION ALL
    SELECT
        'constraint', table_name, column_name, NULL, 'NO', violations,
        concat_ws(' references ', kind, target)
    FROM key_violations
    UNION ALL
    SELECT
        'defect', table_name, column_name, NULL, NULL, violations,
        'regex, range, lateness, or referential-integrity check'
    FROM defect_counts
    UNION ALL
    SELECT
        'outlier_cap', 'raw_order_items', column_name, 'numeric', 'YES', violations,
        'records above SQL-computed 99th percentile'
    FROM outlier_counts
)
SELECT * FROM entries
