-- Every value of a foreign key, and whether its parent has it as it is or once both are trimmed.
WITH children (table_name, column_name, id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id FROM raw_order_payments
), parents (parent_column, parent_id) AS (
    SELECT 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'seller_id', seller_id FROM raw_sellers
)
SELECT
    *,
    EXISTS (FROM parents WHERE parent_column = column_name AND parent_id = id) AS found,
    EXISTS (
        FROM parents WHERE parent_column = column_name AND trim(parent_id, ' ') = trim(id, ' ')
    ) AS found_trimmed
FROM children
