SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(customer_state) = 0, 'state', NULL),
        if(grouping(product_category_bucket) = 0, 'category', NULL),
        if(grouping(purchase_month) = 0, 'month', NULL)
    ), ''), 'all') AS grouped_by,
    customer_state,
    product_category_bucket,
    purchase_month,
    count(*) AS order_count,
    sum(is_late_delivery)::BIGINT AS late_orders,
    avg(is_late_delivery) AS late_rate,
    sum(is_late_delivery * item_value_capped)::DECIMAL(24, 2) AS late_item_value
FROM modelled_orders
GROUP BY CUBE (customer_state, product_category_bucket, purchase_month)
HAVING count(*) > 0
