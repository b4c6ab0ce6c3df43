WITH priced AS (
    SELECT *, price - (SELECT price_cap FROM price_caps) AS excess FROM enriched_items
)
SELECT
    product_category_name,
    count(*) AS item_count,
    count(*) FILTER (excess > 0) AS clipped_items,
    sum(price)::DECIMAL(22, 2) AS item_value,
    sum(greatest(excess, 0))::DECIMAL(24, 4) AS clipped_value,
    quantile_cont(price::DOUBLE, 0.99)::DECIMAL(16, 4) AS category_p99
FROM priced
GROUP BY ALL
