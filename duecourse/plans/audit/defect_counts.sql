WITH totals AS (
    SELECT
        'raw_order_items' AS table_name,
        count(*) FILTER (negative_price) AS price,
        count(*) FILTER (negative_freight) AS freight_value,
        count(*) FILTER (orphan_order) AS orphan_order_id,
        count(*) FILTER (orphan_product) AS orphan_product_id,
        count(*) FILTER (orphan_seller) AS orphan_seller_id
    FROM judged_items
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) FILTER (late) AS delivery_dates
    FROM judged_orders
    UNION ALL BY NAME
    SELECT
        'raw_customers' AS table_name,
        count(*) FILTER (NOT regexp_full_match(customer_state, ' *[A-Za-z]{2} *')) AS customer_state
    FROM raw_customers
    UNION ALL BY NAME
    SELECT
        'raw_sellers' AS table_name,
        count(*) FILTER (NOT regexp_full_match(seller_state, ' *[A-Za-z]{2} *')) AS seller_state
    FROM raw_sellers
)
UNPIVOT totals ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
