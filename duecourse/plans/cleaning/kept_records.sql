-- Every kept row's values as lists of text, before and after they are repaired.
WITH records (table_name, raw_cells, clean_cells) AS (
    SELECT 'raw_orders', [UNPACK(COLUMNS(kept.*)::TEXT)], [UNPACK(COLUMNS(clean.*)::TEXT)]
    FROM kept_orders AS kept
    JOIN clean_orders AS clean ON clean.order_id = trim(kept.order_id, ' ')
    UNION ALL
    SELECT 'raw_order_items', [UNPACK(COLUMNS(kept.*)::TEXT)], [UNPACK(COLUMNS(clean.*)::TEXT)]
    FROM kept_order_items AS kept
    JOIN clean_order_items AS clean ON clean.order_id = trim(kept.order_id, ' ')
        AND clean.order_item_id IS NOT DISTINCT FROM kept.order_item_id
    UNION ALL
    SELECT 'raw_order_payments', [UNPACK(COLUMNS(kept.*)::TEXT)], [UNPACK(COLUMNS(clean.*)::TEXT)]
    FROM kept_order_payments AS kept
    JOIN clean_order_payments AS clean ON clean.order_id = trim(kept.order_id, ' ')
        AND clean.payment_sequential IS NOT DISTINCT FROM kept.payment_sequential
    UNION ALL
    SELECT 'raw_customers', [UNPACK(COLUMNS(kept.*)::TEXT)], [UNPACK(COLUMNS(clean.*)::TEXT)]
    FROM kept_customers AS kept
    JOIN clean_customers AS clean ON clean.customer_id = trim(kept.customer_id, ' ')
    UNION ALL
    SELECT 'raw_products', [UNPACK(COLUMNS(kept.*)::TEXT)], [UNPACK(COLUMNS(clean.*)::TEXT)]
    FROM kept_products AS kept
    JOIN untranslated_products AS clean ON clean.product_id = trim(kept.product_id, ' ')
    UNION ALL
    SELECT 'raw_sellers', [UNPACK(COLUMNS(kept.*)::TEXT)], [UNPACK(COLUMNS(clean.*)::TEXT)]
    FROM kept_sellers AS kept
    JOIN clean_sellers AS clean ON clean.seller_id = trim(kept.seller_id, ' ')
)
SELECT * FROM records
