SELECT
    this.order_id,
    this.customer_key,
    count(known.order_id) AS known_orders,
    count(*) FILTER (known.is_late_delivery = 1) AS known_late_orders,
    ifnull(sum(known.item_value_capped), 0)::DECIMAL(20, 2) AS known_order_value,
    date_diff('day', max(known.order_purchase_timestamp), this.order_purchase_timestamp)::INTEGER
        AS days_since_known_purchase
FROM modelled_orders AS this
LEFT JOIN modelled_orders AS known
    ON known.customer_key = this.customer_key
    AND known.order_purchase_timestamp < this.order_purchase_timestamp
    AND known.order_delivered_customer_date < this.order_purchase_timestamp
GROUP BY this.order_id, this.customer_key, this.order_purchase_timestamp
