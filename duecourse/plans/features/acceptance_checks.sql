WITH outcomes (check_name, failed) AS (
    SELECT 'item_keys_before', count(*) > 1
    FROM raw_records
    WHERE table_name = 'raw_order_items' AND has_key
    GROUP BY record_id, record_number
    UNION ALL
    SELECT 'item_keys_after', count(*) > 1 FROM clean_order_items GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'one_row_per_order', count(*) > 1 FROM feature_store GROUP BY order_id
    UNION ALL
    SELECT 'labels_complete', ifnull(is_late_delivery, -1) NOT IN (0, 1) FROM feature_store
    UNION ALL
    SELECT 'no_item_fan_out', item_count > count(DISTINCT order_item_id)
    FROM feature_store
    JOIN capped_items USING (order_id)
    GROUP BY order_id, item_count
), checks (check_name) AS (
    VALUES
        ('item_keys_before'), ('item_keys_after'), ('one_row_per_order'),
        ('labels_complete'), ('no_item_fan_out')
)
SELECT
    check_name,
    count(failed) AS checked,
    count(*) FILTER (failed) AS violations,
    violations = 0 AS passed
FROM checks
LEFT JOIN outcomes USING (check_name)
GROUP BY check_name
