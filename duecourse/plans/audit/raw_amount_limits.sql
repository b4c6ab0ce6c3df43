-- The 99th percentiles of the raw amounts. Those of cents have at most four decimals.
SELECT
    quantile_cont(price::DOUBLE, 0.99)::DECIMAL(16, 4) AS price_limit,
    quantile_cont(freight_value::DOUBLE, 0.99)::DECIMAL(16, 4) AS freight_limit
FROM raw_order_items
