SELECT
    order_id, order_item_id, product_id, seller_id,
    product_category_name, product_weight_g, seller_state,
    least(price, (SELECT price_cap FROM price_caps)) AS price_capped,
    least(freight_value, (SELECT freight_cap FROM price_caps)) AS freight_capped
FROM enriched_items
