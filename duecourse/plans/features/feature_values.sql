-- The numeric columns of the feature table, with one row per order and feature.
SELECT *
FROM (
    SELECT
        order_id,
        date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
        COLUMNS(* EXCLUDE (
            order_id, customer_id, customer_key, customer_state,
            order_purchase_timestamp, product_category_bucket
        ))::DOUBLE
    FROM feature_store
) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (order_id, month_start))))
