SELECT
    order_id, customer_key,
    prior_customer_orders, days_since_prior_purchase, prior_three_order_value
FROM feature_store
