WITH tracked AS (
    SELECT
        order_purchase_timestamp AS purchased,
        order_estimated_delivery_date AS promised,
        ifnull(order_delivered_customer_date, 'infinity') AS delivered
    FROM clean_orders
    WHERE purchased IS NOT NULL
        AND promised IS NOT NULL
        AND ifnull(order_status, '') NOT IN ('canceled', 'unavailable')
        AND (ifnull(order_status, '') <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
), calendar AS (
    SELECT unnest(generate_series(min(purchased)::DATE, max(purchased)::DATE, INTERVAL 1 DAY))
        AS midnight
    FROM tracked
)
SELECT
    midnight::DATE AS backlog_date,
    count(purchased) AS open_orders,
    count(*) FILTER (promised < midnight) AS overdue_orders
FROM calendar
LEFT JOIN tracked ON purchased <= midnight AND midnight < delivered
GROUP BY ALL
