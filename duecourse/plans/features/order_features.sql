-- The features of every described order that has items, labelled or not.
WITH past AS (
    SELECT
        order_id,
        count(*) AS orders,
        max(earlier.order_purchase_timestamp) AS last_purchase,
        sum(earlier.item_value_capped) FILTER (steps_back <= 3) AS recent_value
    FROM earlier_orders
    GROUP BY order_id
)
SELECT
    order_id,
    customer_id,
    customer_key,
    customer_state,
    order_purchase_timestamp,
    purchase_month,
    purchase_day_of_week,
    order_item_rollup.* EXCLUDE (order_id, dominant_category),
    ifnull(payment_value, 0) AS payment_value,
    ifnull(max_payment_installments, 0) AS max_payment_installments,
    ifnull(payment_type_count, 0) AS payment_type_count,
    ifnull(past.orders, 0)::INTEGER AS prior_customer_orders,
    date_diff('day', last_purchase, order_purchase_timestamp)::INTEGER AS days_since_prior_purchase,
    ifnull(recent_value, 0)::DECIMAL(14, 2) AS prior_three_order_value,
    promised_delivery_days,
    is_late_delivery
FROM described_orders
JOIN order_item_rollup USING (order_id)
LEFT JOIN order_payment_rollup USING (order_id)
LEFT JOIN past USING (order_id)
