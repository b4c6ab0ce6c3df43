-- Clean orders of known customers. The label is null unless the outcome is known.
WITH timed AS (
    SELECT
        *,
        epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp) AS promised_us
    FROM clean_orders
    NATURAL JOIN clean_customers
)
SELECT
    *,
    ifnull(customer_unique_id, customer_id) AS customer_key,
    month(order_purchase_timestamp)::INTEGER AS purchase_month,
    dayofweek(order_purchase_timestamp)::INTEGER AS purchase_day_of_week,
    (sign(promised_us) * ((abs(promised_us) + 432000000) // 864000000) * 0.01)::DECIMAL(14, 2)
        AS promised_delivery_days,
    CASE WHEN order_status = 'delivered'
        THEN (order_estimated_delivery_date < order_delivered_customer_date)::INTEGER
    END AS is_late_delivery
FROM timed
WHERE promised_us IS NOT NULL
