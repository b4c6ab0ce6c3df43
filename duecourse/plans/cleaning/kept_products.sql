-- The raw row that stands for each product.
SELECT DISTINCT ON (trim(product_id, ' ')) *
FROM raw_products AS whole_row
WHERE trim(product_id, ' ') <> ''
ORDER BY whole_row
