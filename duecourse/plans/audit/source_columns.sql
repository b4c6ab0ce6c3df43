-- Every raw column with its position and the name that Spark gives its type.
WITH described (table_name, names, types) AS (
    SELECT 'raw_orders', list(column_name), list(column_type) FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_order_items', list(column_name), list(column_type)
        FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'raw_order_payments', list(column_name), list(column_type)
        FROM (DESCRIBE raw_order_payments)
    UNION ALL SELECT 'raw_customers', list(column_name), list(column_type)
        FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', list(column_name), list(column_type)
        FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_sellers', list(column_name), list(column_type) FROM (DESCRIBE raw_sellers)
    UNION ALL SELECT 'raw_product_category_translation', list(column_name), list(column_type)
        FROM (DESCRIBE raw_product_category_translation)
    UNION ALL SELECT 'raw_order_updates', list(column_name), list(column_type)
        FROM (DESCRIBE raw_order_updates)
    UNION ALL SELECT 'raw_marketing_leads', list(column_name), list(column_type)
        FROM (DESCRIBE raw_marketing_leads)
    UNION ALL SELECT 'raw_marketing_deals', list(column_name), list(column_type)
        FROM (DESCRIBE raw_marketing_deals)
), listed AS (
    SELECT
        table_name,
        unnest(names) AS column_name,
        generate_subscripts(names, 1)::INTEGER AS position,
        unnest(types) AS data_type
    FROM described
)
SELECT * REPLACE (
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type
)
FROM listed
