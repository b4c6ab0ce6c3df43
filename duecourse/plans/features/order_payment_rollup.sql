SELECT
    order_id,
    sum(payment_value)::DECIMAL(14, 2) AS payment_value,
    max(payment_installments) AS max_payment_installments,
    list_unique(list(payment_type))::BIGINT AS payment_type_count
FROM clean_order_payments
GROUP BY ALL
