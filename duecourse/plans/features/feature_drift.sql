WITH numbers AS (
    SELECT *, month_start < DATE '2023-07-01' AS is_baseline
    FROM feature_values
    WHERE feature <> 'purchase_month'
), cuts AS (
    SELECT feature, quantile_cont(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles
    FROM numbers
    WHERE is_baseline
    GROUP BY ALL
), binned (feature, is_baseline, bin) AS (
    SELECT
        feature,
        is_baseline,
        CASE WHEN number IS NOT NULL
            THEN [sign(number - round(cut, 6)) FOR cut IN ifnull(deciles, [])]::TEXT
        END
    FROM numbers
    LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT
        unnest(['customer_state', 'product_category_bucket']),
        order_purchase_timestamp < TIMESTAMP '2023-07-01',
        unnest([customer_state, product_category_bucket])
    FROM feature_store
), shares AS (
    SELECT
        feature,
        count(*) FILTER (is_baseline) AS old,
        count(*) FILTER (NOT is_baseline) AS new,
        (old + 0.5) / sum(old + 0.5) OVER (PARTITION BY feature) AS old_share,
        (new + 0.5) / sum(new + 0.5) OVER (PARTITION BY feature) AS new_share
    FROM binned
    GROUP BY feature, bin
)
SELECT
    feature,
    sum(old)::BIGINT AS baseline_orders,
    sum(new)::BIGINT AS later_orders,
    count(*) AS bin_count,
    CASE WHEN baseline_orders > 0 AND later_orders > 0
        THEN sum((new_share - old_share) * ln(new_share / old_share))
    END AS stability_index,
    ifnull(stability_index > 0.25, false) AND feature NOT IN (
        'prior_customer_orders', 'days_since_prior_purchase', 'prior_three_order_value'
    ) AS retrain
FROM shares
GROUP BY feature
