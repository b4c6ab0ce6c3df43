WITH splits AS (
    SELECT order_id, if(order_purchase_timestamp < TIMESTAMP '2023-07-01', 'train', 'test') AS split
    FROM modelled_orders
), training_items AS (
    SELECT * FROM clean_order_items JOIN splits USING (order_id) WHERE split = 'train'
), with_caps AS (
    SELECT
        *,
        (SELECT quantile_cont(price::DOUBLE, 0.99) FROM training_items)::DECIMAL(16, 4)
            AS price_cap,
        (SELECT quantile_cont(freight_value::DOUBLE, 0.99) FROM training_items)::DECIMAL(16, 4)
            AS freight_cap
    FROM splits
), totals AS (
    SELECT
        with_caps.*,
        count(*) AS items,
        sum(least(price, price_cap)) AS goods,
        sum(least(freight_value, freight_cap)) AS freight
    FROM with_caps
    JOIN enriched_items USING (order_id)
    GROUP BY ALL
), past AS (
    SELECT earlier_orders.order_id, sum(round(goods, 2)) AS recent_value
    FROM earlier_orders
    JOIN totals ON totals.order_id = earlier.order_id
    WHERE steps_back <= 3
    GROUP BY ALL
)
SELECT
    order_id,
    split,
    price_cap,
    freight_cap,
    round(goods, 2)::DECIMAL(14, 2) AS item_value_capped,
    round(freight, 2)::DECIMAL(14, 2) AS freight_value_capped,
    (((goods * 10000)::BIGINT // items + 50) // 100 * 0.01)::DECIMAL(14, 2)
        AS avg_item_price_capped,
    ifnull(recent_value, 0)::DECIMAL(14, 2) AS prior_three_order_value
FROM totals
LEFT JOIN past USING (order_id)
