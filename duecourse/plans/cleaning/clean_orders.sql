SELECT * REPLACE (
    trim(order_id, ' ') AS order_id,
    trim(customer_id, ' ') AS customer_id,
    nullif(lower(trim(order_status, ' ')), '') AS order_status
)
FROM kept_orders
