-- Every raw value as text. A column of an empty table has one row, which is not `stored`.
WITH all_rows (table_name, cells) AS (
    SELECT 'raw_orders', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_orders
    UNION ALL SELECT 'raw_order_items', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_order_payments
    UNION ALL SELECT 'raw_customers', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_customers
    UNION ALL SELECT 'raw_products', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_products
    UNION ALL SELECT 'raw_sellers', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_sellers
    UNION ALL SELECT 'raw_product_category_translation', [UNPACK(COLUMNS(*)::TEXT)]
        FROM raw_product_category_translation
    UNION ALL SELECT 'raw_order_updates', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_order_updates
    UNION ALL SELECT 'raw_marketing_leads', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_marketing_leads
    UNION ALL SELECT 'raw_marketing_deals', [UNPACK(COLUMNS(*)::TEXT)] FROM raw_marketing_deals
)
SELECT source_columns.*, cells IS NOT NULL AS stored, cells[position] AS cell
FROM source_columns
LEFT JOIN all_rows USING (table_name)
