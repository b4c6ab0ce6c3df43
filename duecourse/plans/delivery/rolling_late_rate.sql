WITH daily AS (
    SELECT
        customer_state,
        order_delivered_customer_date::DATE AS delivery_date,
        count(*) AS order_count,
        sum(is_late_delivery)::BIGINT AS late_orders
    FROM labelled_orders
    GROUP BY ALL
)
SELECT
    today.*,
    sum(recent.order_count)::BIGINT AS orders_28d,
    sum(recent.late_orders)::BIGINT AS late_orders_28d,
    sum(recent.late_orders) / sum(recent.order_count) AS late_rate_28d
FROM daily AS today
JOIN daily AS recent
    ON recent.customer_state IS NOT DISTINCT FROM today.customer_state
    AND today.delivery_date - recent.delivery_date BETWEEN 0 AND 27
GROUP BY ALL
