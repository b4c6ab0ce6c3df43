-- The mean is taken in integers, because DuckDB averages decimals as doubles.
SELECT
    order_id,
    count(*) AS item_count,
    round(sum(price_capped), 2)::DECIMAL(14, 2) AS item_value_capped,
    round(sum(freight_capped), 2)::DECIMAL(14, 2) AS freight_value_capped,
    (((sum(price_capped) * 10000)::BIGINT // count(*) + 50) // 100 * 0.01)::DECIMAL(14, 2)
        AS avg_item_price_capped,
    list_unique(list(product_category_name))::BIGINT AS distinct_categories,
    mode(product_category_name ORDER BY product_category_name) AS dominant_category,
    CASE
        WHEN dominant_category IS NULL THEN 'unknown'
        -- The categories that keep a bucket of their own.
        WHEN dominant_category IN (
            'bed_bath_table', 'health_beauty', 'sports_leisure', 'computers_accessories',
            'furniture_decor', 'housewares', 'watches_gifts', 'telephony'
        ) THEN dominant_category
        ELSE 'other'
    END AS product_category_bucket,
    list_unique(list(seller_state))::BIGINT AS distinct_seller_states,
    max(product_weight_g) AS max_product_weight_g
FROM capped_items
GROUP BY order_id
