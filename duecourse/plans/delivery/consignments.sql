-- One row per labelled order and known seller.
SELECT described_orders.*, seller_id, seller_state, min(shipping_limit_date) AS handover_due
FROM described_orders
JOIN clean_order_items USING (order_id)
JOIN clean_sellers USING (seller_id)
WHERE is_late_delivery IS NOT NULL
GROUP BY ALL
