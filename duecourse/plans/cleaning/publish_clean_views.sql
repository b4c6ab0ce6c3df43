WITH sizes (entity, raw_rows, clean_rows, clean_keys) AS (
    SELECT 'orders', (SELECT count(*) FROM raw_orders), count(*),
        count(DISTINCT order_id)
    FROM clean_orders
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM raw_order_items), count(*),
        count(DISTINCT (order_id, order_item_id))
    FROM clean_order_items
    UNION ALL
    SELECT 'order_payments', (SELECT count(*) FROM raw_order_payments), count(*),
        count(DISTINCT (order_id, payment_sequential))
    FROM clean_order_payments
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*),
        count(DISTINCT customer_id)
    FROM clean_customers
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM raw_products), count(*),
        count(DISTINCT product_id)
    FROM clean_products
    UNION ALL
    SELECT 'sellers', (SELECT count(*) FROM raw_sellers), count(*),
        count(DISTINCT seller_id)
    FROM clean_sellers
)
SELECT 'clean_' || entity AS view_name, 'raw_' || entity AS source_table, * EXCLUDE (entity)
FROM sizes
