WITH described (table_name, names, types) AS (
    SELECT 'clean_orders', list(column_name), list(column_type)
    FROM (DESCRIBE SELECT * FROM clean_orders)
    UNION ALL
    SELECT 'clean_order_items', list(column_name), list(column_type)
    FROM (DESCRIBE SELECT * FROM clean_order_items)
    UNION ALL
    SELECT 'clean_order_payments', list(column_name), list(column_type)
    FROM (DESCRIBE SELECT * FROM clean_order_payments)
    UNION ALL
    SELECT 'clean_customers', list(column_name), list(column_type)
    FROM (DESCRIBE SELECT * FROM clean_customers)
    UNION ALL
    SELECT 'clean_products', list(column_name), list(column_type)
    FROM (DESCRIBE SELECT * FROM clean_products)
    UNION ALL
    SELECT 'clean_sellers', list(column_name), list(column_type)
    FROM (DESCRIBE SELECT * FROM clean_sellers)
), all_rows (table_name, cells) AS (
    SELECT 'clean_orders', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_orders
    UNION ALL
    SELECT 'clean_order_items', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_order_items
    UNION ALL
    SELECT 'clean_order_payments', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_order_payments
    UNION ALL
    SELECT 'clean_customers', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_customers
    UNION ALL
    SELECT 'clean_products', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_products
    UNION ALL
    SELECT 'clean_sellers', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_sellers
), listed AS (
    SELECT
        table_name,
        unnest(names) AS column_name,
        generate_subscripts(names, 1)::INTEGER AS position,
        unnest(types) AS kind
    FROM described
)
SELECT
    table_name,
    column_name,
    position,
    CASE kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(kind)
    END AS data_type,
    count(cells) AS row_count,
    count(cells) - count(cells[position]) AS null_count,
    sum(
        CASE kind
            WHEN 'TIMESTAMP' THEN NULL
            WHEN 'VARCHAR' THEN ifnull(strlen(cells[position]), 0)
            ELSE ifnull(cells[position]::DECIMAL(28, 2), 0)
        END
    )::DECIMAL(28, 2) AS control_total
FROM listed
LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
