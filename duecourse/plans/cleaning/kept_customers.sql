-- The raw row that stands for each customer record.
SELECT DISTINCT ON (trim(customer_id, ' ')) *
FROM raw_customers AS whole_row
WHERE trim(customer_id, ' ') <> ''
ORDER BY customer_unique_id IS NULL, whole_row
