SELECT row_number() OVER (ORDER BY order_id) AS position, * FROM feature_store
