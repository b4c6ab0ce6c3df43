-- The raw row that stands for each order and position.
SELECT DISTINCT ON (trim(order_id, ' '), order_item_id) *
FROM raw_order_items AS whole_row
WHERE trim(order_id, ' ') <> '' AND order_item_id IS NOT NULL
ORDER BY product_id IS NULL, seller_id IS NULL, price IS NULL, whole_row
