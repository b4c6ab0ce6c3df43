SELECT * REPLACE (
    trim(seller_id, ' ') AS seller_id,
    nullif(lower(trim(seller_city, ' ')), '') AS seller_city,
    nullif(upper(trim(seller_state, ' ')), '') AS seller_state
)
FROM kept_sellers
