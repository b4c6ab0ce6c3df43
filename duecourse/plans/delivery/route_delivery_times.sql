WITH trips AS (
    SELECT DISTINCT
        * EXCLUDE (seller_id, handover_due),
        (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
            AS real_days
    FROM consignments
)
SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    avg(is_late_delivery) AS late_rate,
    quantile_cont(real_days, 0.5) AS median_days,
    quantile_cont(real_days, 0.9) AS p90_days,
    quantile_cont(promised_delivery_days::DOUBLE, 0.5) AS median_promised_days
FROM trips
GROUP BY ALL
