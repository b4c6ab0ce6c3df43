SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (delivered) AS delivered_rows,
    count(cohort_label) AS cohort_rows,
    avg(cohort_label) AS late_share,
    count(*) FILTER (
        order_purchase_timestamp
            > least(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)
        OR order_approved_at > least(order_delivered_carrier_date, order_delivered_customer_date)
        OR order_delivered_carrier_date > order_delivered_customer_date
    ) AS disordered_rows
FROM judged_orders
GROUP BY ALL
