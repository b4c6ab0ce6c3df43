-- The rows of all six tables in one shape, with each row's values as a list of text.
WITH records (table_name, record_id, record_number, cells) AS (
    SELECT 'raw_orders', trim(order_id, ' '), NULL::INTEGER, [UNPACK(COLUMNS(*)::TEXT)]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', trim(order_id, ' '), order_item_id, [UNPACK(COLUMNS(*)::TEXT)]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', trim(order_id, ' '), payment_sequential, [UNPACK(COLUMNS(*)::TEXT)]
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_customers', trim(customer_id, ' '), NULL::INTEGER, [UNPACK(COLUMNS(*)::TEXT)]
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', trim(product_id, ' '), NULL::INTEGER, [UNPACK(COLUMNS(*)::TEXT)]
    FROM raw_products
    UNION ALL
    SELECT 'raw_sellers', trim(seller_id, ' '), NULL::INTEGER, [UNPACK(COLUMNS(*)::TEXT)]
    FROM raw_sellers
)
SELECT
    *,
    coalesce(record_id, '') <> ''
        AND (record_number IS NOT NULL OR table_name <> 'raw_order_items') AS has_key
FROM records
