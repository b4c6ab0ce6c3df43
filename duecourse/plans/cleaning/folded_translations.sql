SELECT
    nullif(lower(trim(product_category_name, ' ')), '') AS source_name,
    nullif(lower(trim(product_category_name_english, ' ')), '') AS english_name
FROM raw_product_category_translation
