SELECT order_features.* EXCLUDE (is_late_delivery)
FROM order_features
JOIN clean_orders USING (order_id)
WHERE order_delivered_customer_date IS NULL
    AND ifnull(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
