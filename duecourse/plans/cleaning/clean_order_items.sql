SELECT * REPLACE (
    trim(order_id, ' ') AS order_id,
    trim(product_id, ' ') AS product_id,
    trim(seller_id, ' ') AS seller_id,
    if(price > 0, price, 0) AS price,
    if(freight_value > 0, freight_value, 0) AS freight_value
)
FROM kept_order_items
