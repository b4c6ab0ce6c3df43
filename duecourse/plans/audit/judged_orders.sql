-- Every raw order with what the audit asks of it.
SELECT
    *,
    lower(trim(order_status, ' ')) = 'delivered' AS delivered,
    order_estimated_delivery_date < order_delivered_customer_date AS late,
    if(delivered, late::INTEGER, NULL) AS cohort_label
FROM raw_orders
