SELECT
    month_start,
    feature,
    count(number) AS value_count,
    count(*) - count(number) AS null_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS avg_value,
    stddev_samp(number) AS stddev_value,
    median(number) AS median_value
FROM feature_values
GROUP BY ALL
