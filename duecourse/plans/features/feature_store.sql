SELECT * FROM order_features WHERE is_late_delivery IS NOT NULL
