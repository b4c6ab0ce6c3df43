WITH used AS (
    SELECT
        product_category_name AS category,
        count(DISTINCT product_id) AS product_count,
        count(order_id) AS item_count
    FROM untranslated_products
    LEFT JOIN clean_order_items USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    category,
    CASE
        WHEN count(source_name) = 0 THEN 'missing'
        WHEN count(source_name) > 1 THEN 'repeated'
        WHEN count(english_name) = 0 THEN 'blank'
        ELSE 'ok'
    END AS status,
    count(source_name) AS translation_rows,
    product_count,
    item_count
FROM used
LEFT JOIN folded_translations ON source_name = category
GROUP BY category, product_count, item_count
