WITH remaining AS (
    SELECT
        *,
        row(
            customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date
        ) AS state
    FROM order_states
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC)
), opening AS (
    SELECT *
    FROM remaining
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY order_id ORDER BY updated_at NULLS FIRST
    )
)
SELECT
    order_id,
    (row_number() OVER in_order)::INTEGER AS version,
    updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to,
    * EXCLUDE (order_id, update_id, updated_at, state)
FROM opening
WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
