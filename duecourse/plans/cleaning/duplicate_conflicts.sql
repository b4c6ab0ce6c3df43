SELECT
    table_name,
    record_id,
    record_number,
    column_name,
    count(DISTINCT [cells[position]]) AS distinct_values,
    count(*) AS row_count
FROM raw_records
JOIN source_columns USING (table_name)
WHERE has_key AND position > 1 AND column_name NOT IN ('order_item_id', 'payment_sequential')
GROUP BY ALL
HAVING distinct_values > 1
