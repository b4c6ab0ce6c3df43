-- Every raw item with the outcome of each rule.
SELECT
    *,
    count(*) OVER (PARTITION BY order_id, order_item_id) > 1 AS duplicate_key,
    price < 0 AS negative_price,
    freight_value < 0 AS negative_freight,
    price > (SELECT price_limit FROM raw_amount_limits) AS price_outlier,
    freight_value > (SELECT freight_limit FROM raw_amount_limits) AS freight_outlier,
    NOT EXISTS (FROM raw_orders WHERE order_id = item.order_id) AS orphan_order,
    NOT EXISTS (FROM raw_products WHERE product_id = item.product_id) AS orphan_product,
    NOT EXISTS (FROM raw_sellers WHERE seller_id = item.seller_id) AS orphan_seller
FROM raw_order_items AS item
