SELECT *
FROM clean_order_items
NATURAL JOIN clean_products
NATURAL JOIN clean_sellers
