WITH stages AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
        is_late_delivery,
        unnest(['approval', 'handling', 'transit']) AS stage,
        unnest([
            epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp),
            epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at),
            epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)
        ]) / 3600e6 AS duration
    FROM described_orders
    WHERE is_late_delivery IS NOT NULL
)
SELECT
    month_start,
    is_late_delivery,
    stage,
    count(*) FILTER (duration >= 0) AS timed_count,
    count(*) FILTER (duration IS NULL) AS missing_count,
    count(*) FILTER (duration < 0) AS negative_count,
    avg(duration) FILTER (duration >= 0) AS avg_hours,
    median(duration) FILTER (duration >= 0) AS median_hours
FROM stages
GROUP BY ALL
