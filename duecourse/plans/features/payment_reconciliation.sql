WITH bills AS (
    SELECT order_id, sum(price + freight_value)::DECIMAL(18, 2) AS billed
    FROM clean_order_items
    GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(payment_value)::DECIMAL(18, 2) AS paid
    FROM clean_order_payments
    GROUP BY ALL
)
SELECT
    order_id,
    billed,
    paid,
    (ifnull(paid, 0) - ifnull(billed, 0))::DECIMAL(18, 2) AS difference,
    CASE
        WHEN paid IS NULL THEN 'no_payment'
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid < billed THEN 'underpaid'
        ELSE 'overpaid'
    END AS finding
FROM bills
FULL JOIN receipts USING (order_id)
WHERE billed IS DISTINCT FROM paid
