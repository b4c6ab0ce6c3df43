SELECT
    seller_id,
    seller_state,
    count(*) AS order_count,
    sum(is_late_delivery)::BIGINT AS late_orders,
    avg(is_late_delivery) AS late_rate,
    count(*) FILTER (order_delivered_carrier_date > handover_due) AS missed_handovers,
    rank() OVER (ORDER BY sum(is_late_delivery) DESC) AS late_rank
FROM consignments
GROUP BY seller_id, seller_state
