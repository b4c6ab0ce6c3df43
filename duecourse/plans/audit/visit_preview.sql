SELECT
    (row_number() OVER (ORDER BY customer_unique_id, visit_number))::INTEGER AS position,
    order_id,
    visit_number,
    days_since_prior
FROM visit_sequence
QUALIFY position <= 20
