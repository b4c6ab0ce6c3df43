SELECT
    order_id,
    order_status,
    CASE
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
        WHEN order_purchase_timestamp IS NULL
            OR order_delivered_customer_date IS NULL
            OR order_estimated_delivery_date IS NULL THEN 'missing_time'
        WHEN NOT EXISTS (FROM clean_customers WHERE customer_id = this.customer_id)
            THEN 'no_customer'
        WHEN NOT EXISTS (FROM clean_order_items WHERE order_id = this.order_id) THEN 'no_items'
        ELSE 'only_orphan_items'
    END AS reason
FROM clean_orders AS this
ANTI JOIN modelled_orders USING (order_id)
