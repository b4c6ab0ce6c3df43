WITH aged AS (
    SELECT
        customer_state,
        is_late_delivery IS NOT NULL AS delivered,
        (
            if(delivered, order_delivered_customer_date::DATE, DATE '2023-12-31')
            - order_purchase_timestamp::DATE
        )::INTEGER AS age_days
    FROM described_orders
    WHERE delivered OR (
        order_delivered_customer_date IS NULL
        AND ifnull(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
    )
), counted AS (
    SELECT
        customer_state,
        age_days,
        (sum(count(*)) OVER (PARTITION BY customer_state ORDER BY age_days DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (delivered) AS delivered_orders,
        count(*) FILTER (NOT delivered) AS waiting_orders
    FROM aged
    WHERE age_days >= 0
    GROUP BY customer_state, age_days
)
SELECT
    *,
    product(1 - delivered_orders / at_risk) OVER (PARTITION BY customer_state ORDER BY age_days)
        AS undelivered_share
FROM counted
