SELECT product.* REPLACE (coalesce(english_name, product_category_name) AS product_category_name)
FROM untranslated_products AS product
LEFT JOIN folded_translations ON source_name = product_category_name
