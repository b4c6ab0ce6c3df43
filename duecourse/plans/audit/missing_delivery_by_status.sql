SELECT
    order_status,
    count(*) AS orders,
    count(*) - count(order_delivered_customer_date) AS missing_delivery_date
FROM raw_orders
GROUP BY ALL
