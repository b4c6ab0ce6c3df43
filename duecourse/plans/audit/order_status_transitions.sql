WITH stages (status, stage) AS (
    VALUES
        ('created', 1), ('approved', 2), ('invoiced', 2), ('processing', 2), ('shipped', 3),
        ('delivered', 4), ('canceled', 5), ('unavailable', 5)
), changes AS (
    SELECT order_id, lag(order_status) OVER in_order AS from_status, order_status AS to_status
    FROM (SELECT DISTINCT * FROM order_states)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER in_order > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT
    from_status,
    to_status,
    count(*) AS transition_count,
    count(DISTINCT order_id) AS order_count,
    later.stage < earlier.stage AS is_impossible
FROM changes
LEFT JOIN stages AS earlier ON earlier.status = from_status
LEFT JOIN stages AS later ON later.status = to_status
GROUP BY ALL
