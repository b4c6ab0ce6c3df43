SELECT
    count(*) AS item_count,
    quantile_cont(price::DOUBLE, 0.99)::DECIMAL(16, 4) AS price_cap,
    quantile_cont(freight_value::DOUBLE, 0.99)::DECIMAL(16, 4) AS freight_cap
FROM clean_order_items
