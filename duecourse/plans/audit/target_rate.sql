SELECT count(cohort_label) AS cohort_rows, avg(cohort_label) AS late_share FROM judged_orders
