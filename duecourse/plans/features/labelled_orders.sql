SELECT
    order_id, customer_id, customer_key, customer_state,
    order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
    purchase_month, purchase_day_of_week, promised_delivery_days, is_late_delivery
FROM described_orders
WHERE is_late_delivery IS NOT NULL
