SELECT * REPLACE (
    trim(order_id, ' ') AS order_id,
    nullif(lower(trim(payment_type, ' ')), '') AS payment_type,
    if(payment_installments > 0, payment_installments, 0) AS payment_installments,
    if(payment_value > 0, payment_value, 0) AS payment_value
)
FROM kept_order_payments
