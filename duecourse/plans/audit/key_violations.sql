WITH declared (table_name, column_name, kind, target) AS (
    VALUES
        ('raw_orders', 'order_id', 'PRIMARY KEY', NULL),
        ('raw_order_items', 'order_id', 'PRIMARY KEY', NULL),
        ('raw_order_items', 'order_item_id', 'PRIMARY KEY', NULL),
        ('raw_order_payments', 'order_id', 'PRIMARY KEY', NULL),
        ('raw_order_payments', 'payment_sequential', 'PRIMARY KEY', NULL),
        ('raw_customers', 'customer_id', 'PRIMARY KEY', NULL),
        ('raw_products', 'product_id', 'PRIMARY KEY', NULL),
        ('raw_sellers', 'seller_id', 'PRIMARY KEY', NULL),
        ('raw_product_category_translation', 'product_category_name', 'UNIQUE', NULL),
        ('raw_orders', 'customer_id', 'FOREIGN KEY', 'raw_customers.customer_id'),
        ('raw_order_items', 'order_id', 'FOREIGN KEY', 'raw_orders.order_id'),
        ('raw_order_items', 'product_id', 'FOREIGN KEY', 'raw_products.product_id'),
        ('raw_order_items', 'seller_id', 'FOREIGN KEY', 'raw_sellers.seller_id'),
        ('raw_order_payments', 'order_id', 'FOREIGN KEY', 'raw_orders.order_id')
), key_sizes (table_name, size) AS (
    SELECT 'raw_orders', count(*) FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items', count(*) FROM raw_order_items GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'raw_order_payments', count(*)
    FROM raw_order_payments GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'raw_customers', count(*) FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT 'raw_products', count(*) FROM raw_products GROUP BY product_id
    UNION ALL
    SELECT 'raw_sellers', count(*) FROM raw_sellers GROUP BY seller_id
    UNION ALL
    SELECT 'raw_product_category_translation', count(*)
    FROM raw_product_category_translation GROUP BY lower(trim(product_category_name, ' '))
)
SELECT
    *,
    CASE WHEN target IS NULL
        THEN (SELECT count(*) FROM key_sizes WHERE table_name = declared.table_name AND size > 1)
        ELSE (
            SELECT count(*) FILTER (NOT found)
            FROM foreign_key_values
            WHERE table_name = declared.table_name AND column_name = declared.column_name
        )
    END AS violations
FROM declared
