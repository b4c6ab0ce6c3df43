SELECT * RENAME (update_id AS last_update_id, updated_at AS last_updated_at)
FROM order_states
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
)
