WITH diagnostics AS (
    SELECT
        'raw_orders' AS table_name,
        'target_cohort' AS metric,
        'is_late_delivery' AS column_name,
        cohort_rows AS row_count,
        late_share AS avg_value
    FROM target_rate
    UNION ALL
    SELECT table_name, metric, shown_as, violations, NULL
    FROM key_violations
    JOIN (
        VALUES
            ('PRIMARY KEY', 'order_id', 'duplicate_item_key', 'order_id/order_item_id'),
            ('FOREIGN KEY', 'order_id', 'orphan_customer_order', 'order_id'),
            ('FOREIGN KEY', 'product_id', 'orphan_product', 'product_id'),
            ('FOREIGN KEY', 'seller_id', 'orphan_seller', 'seller_id')
    ) AS metrics (kind, column_name, metric, shown_as) USING (kind, column_name)
    WHERE table_name = 'raw_order_items'
)
SELECT
    table_name,
    'numeric_distribution' AS metric,
    * EXCLUDE (table_name) RENAME (value_count AS row_count)
FROM numeric_profile
UNION ALL BY NAME
SELECT *, 0 AS null_count FROM diagnostics
