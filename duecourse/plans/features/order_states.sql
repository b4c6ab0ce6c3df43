-- Every state that an order has been in: its clean row, without a time, and each update once.
SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS updated_at FROM clean_orders
UNION BY NAME
SELECT * REPLACE (
    trim(order_id, ' ') AS order_id,
    trim(customer_id, ' ') AS customer_id,
    nullif(lower(trim(order_status, ' ')), '') AS order_status
)
FROM raw_order_updates
WHERE trim(order_id, ' ') <> ''
