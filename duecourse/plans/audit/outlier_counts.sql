SELECT 'price' AS column_name, count(*) AS violations FROM judged_items WHERE price_outlier
UNION ALL
SELECT 'freight_value', count(*) FROM judged_items WHERE freight_outlier
