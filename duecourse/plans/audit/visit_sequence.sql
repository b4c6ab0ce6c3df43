SELECT
    customer_unique_id,
    row_number() OVER visits AS visit_number,
    order_id,
    order_purchase_timestamp,
    date_diff('day', lag(order_purchase_timestamp) OVER visits, order_purchase_timestamp)::INTEGER
        AS days_since_prior
FROM raw_orders
JOIN raw_customers USING (customer_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
WINDOW visits AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
