-- Each described order with every modelled order that its customer placed before it.
SELECT
    later.order_id,
    earlier,
    row_number() OVER (
        PARTITION BY later.order_id
        ORDER BY earlier.order_purchase_timestamp DESC, earlier.order_id DESC
    ) AS steps_back
FROM described_orders AS later
JOIN modelled_orders AS earlier USING (customer_key)
WHERE (earlier.order_purchase_timestamp, earlier.order_id)
    < (later.order_purchase_timestamp, later.order_id)
