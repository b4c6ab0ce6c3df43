-- Clean products with their category still in the source language.
SELECT * REPLACE (
    trim(product_id, ' ') AS product_id,
    nullif(lower(trim(product_category_name, ' ')), '') AS product_category_name
)
FROM kept_products
