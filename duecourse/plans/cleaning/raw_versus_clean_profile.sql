WITH clean_cells AS (
    SELECT 'raw_order_items' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM clean_order_items
    UNION ALL SELECT 'raw_order_payments', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_order_payments
    UNION ALL SELECT 'raw_customers', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_customers
    UNION ALL SELECT 'raw_products', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_products
    UNION ALL SELECT 'raw_sellers', [UNPACK(COLUMNS(*)::TEXT)] FROM clean_sellers
), raw AS (
    SELECT table_name, column_name, 'raw' AS stage, * EXCLUDE (table_name, column_name)
    FROM numeric_profile
    WHERE table_name IN (SELECT table_name FROM source_readiness)
), clean_numbers AS (
    SELECT table_name, column_name, cells, try_cast(cells[position] AS DOUBLE) AS number
    FROM raw
    JOIN source_columns USING (table_name, column_name)
    LEFT JOIN clean_cells USING (table_name)
)
SELECT * FROM raw
UNION ALL
SELECT
    table_name, column_name, 'clean', count(number), count(cells) - count(number),
    min(number), max(number), avg(number), stddev_samp(number), median(number)
FROM clean_numbers
GROUP BY table_name, column_name
