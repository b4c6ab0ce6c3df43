WITH outcomes AS (
    SELECT
        seller_id AS seller,
        greatest(order_purchase_timestamp, order_delivered_customer_date) AS known_at,
        is_late_delivery AS was_late
    FROM consignments
)
SELECT
    order_id,
    seller_id,
    count(was_late) AS recent_orders,
    count(*) FILTER (was_late = 1) AS recent_late_orders,
    avg(was_late) AS recent_late_rate
FROM consignments
LEFT JOIN outcomes
    ON seller = seller_id
    AND known_at < order_purchase_timestamp
    AND known_at >= order_purchase_timestamp - INTERVAL 90 DAY
GROUP BY ALL
