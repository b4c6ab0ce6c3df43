-- The raw row that stands for each order and payment number.
SELECT DISTINCT ON (trim(order_id, ' '), payment_sequential) *
FROM raw_order_payments AS whole_row
WHERE trim(order_id, ' ') <> ''
ORDER BY -payment_value, whole_row
