SELECT * REPLACE (
    trim(customer_id, ' ') AS customer_id,
    nullif(trim(customer_unique_id, ' '), '') AS customer_unique_id,
    nullif(lower(trim(customer_city, ' ')), '') AS customer_city,
    nullif(upper(trim(customer_state, ' ')), '') AS customer_state
)
FROM kept_customers
