WITH addresses (table_name, record_id, zip_code_prefix, current_state) AS (
    SELECT 'raw_customers', customer_id, customer_zip_code_prefix, customer_state
    FROM clean_customers
    UNION ALL
    SELECT 'raw_sellers', seller_id, seller_zip_code_prefix, seller_state FROM clean_sellers
), votes AS (
    SELECT zip_code_prefix, current_state AS state, count(*) AS holders
    FROM addresses
    WHERE zip_code_prefix > 0 AND regexp_full_match(current_state, '[A-Za-z]{2}')
    GROUP BY ALL
)
SELECT
    addresses.*,
    ifnull(sum(holders), 0)::BIGINT AS neighbour_count,
    ifnull(max(holders), 0) AS top_state_count,
    CASE WHEN 2 * max(holders) > sum(holders) THEN arg_max(state, holders) END AS proposed_state
FROM addresses
LEFT JOIN votes USING (zip_code_prefix)
WHERE regexp_full_match(current_state, '[A-Za-z]{2}') IS NOT TRUE
GROUP BY ALL
