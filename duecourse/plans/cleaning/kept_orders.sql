-- The raw row that stands for each order.
SELECT DISTINCT ON (trim(order_id, ' ')) *
FROM raw_orders AS whole_row
WHERE trim(order_id, ' ') <> ''
ORDER BY order_purchase_timestamp, whole_row
