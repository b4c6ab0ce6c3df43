-- Holds for a feature table with at least one row; the job lists the pairs even without any.
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.number + b.number) AS pair_count,
    nullif(corr(a.number, b.number), 'NaN'::DOUBLE) AS correlation
FROM feature_values AS a
JOIN feature_values AS b ON a.order_id = b.order_id AND a.feature < b.feature
GROUP BY ALL
