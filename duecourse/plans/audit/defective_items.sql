SELECT
    order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    concat_ws(
        ',',
        if(duplicate_key, 'duplicate_key', NULL),
        if(negative_price, 'negative_price', NULL),
        if(negative_freight, 'negative_freight', NULL),
        if(price_outlier, 'price_outlier', NULL),
        if(freight_outlier, 'freight_outlier', NULL),
        if(orphan_order, 'orphan_order', NULL),
        if(orphan_product, 'orphan_product', NULL),
        if(orphan_seller, 'orphan_seller', NULL)
    ) AS defects
FROM judged_items
WHERE defects <> ''
