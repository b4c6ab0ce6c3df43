"""Logistics reports on late deliveries by region, time period and seller."""
