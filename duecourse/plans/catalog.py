"""Registry of all batch jobs that read a source folder, keyed by job name."""

from duecourse.plans import phases
from duecourse.plans.audit import (
    defects,
    feed,
    keys,
    outcomes,
    profiles,
    references,
    reports,
)
from duecourse.plans.cleaning import addresses, identity, stored, tables
from duecourse.plans.cleaning import review as cleaning_review
from duecourse.plans.delivery import sellers, survival, trends
from duecourse.plans.features import (
    caps,
    context,
    drift,
    history,
    order_history,
    rollups,
    store,
    training,
    updates,
)
from duecourse.plans.features import review as feature_review
from duecourse.plans.models import (
    calibration,
    evaluation,
    odds,
    promises,
    risk,
    watchlist,
)

_JOBS = (
    profiles.source_readiness,
    profiles.column_profile,
    profiles.numeric_profile,
    profiles.approx_numeric_quantiles,
    profiles.approx_distinct_profile,
    profiles.approx_heavy_keys,
    keys.key_violations,
    keys.declared_constraint_audit,
    keys.orphan_keys,
    references.discover_references,
    defects.defect_counts,
    defects.outlier_counts,
    defects.defective_items,
    outcomes.target_rate,
    outcomes.missing_delivery_by_status,
    outcomes.monthly_order_quality,
    outcomes.visit_sequence,
    outcomes.visit_preview,
    feed.update_feed_quality,
    feed.order_status_transitions,
    reports.eda_summary,
    reports.quality_audit,
    tables.clean_orders,
    tables.clean_order_items,
    tables.clean_order_payments,
    tables.clean_customers,
    tables.clean_products,
    tables.clean_sellers,
    tables.publish_clean_views,
    stored.store_clean_tables,
    cleaning_review.cleaning_rejects,
    cleaning_review.cleaning_changes,
    cleaning_review.duplicate_conflicts,
    cleaning_review.raw_versus_clean_profile,
    cleaning_review.translation_coverage,
    identity.customer_identity_groups,
    addresses.address_state_repairs,
    caps.price_caps,
    caps.approx_price_caps,
    rollups.capped_items,
    rollups.order_item_rollup,
    rollups.order_payment_rollup,
    context.labelled_orders,
    history.customer_history,
    history.point_in_time_history,
    store.feature_store,
    store.feature_store_export,
    store.open_order_features,
    training.features_with_training_caps,
    updates.upsert_order_updates,
    updates.feature_store_refresh,
    order_history.order_state_history,
    feature_review.acceptance_checks,
    feature_review.cohort_attrition,
    feature_review.payment_reconciliation,
    feature_review.cap_impact_by_category,
    feature_review.monthly_feature_profile,
    feature_review.feature_correlations,
    drift.feature_drift,
    phases.run_all_phases,
    trends.late_rate_by_segment,
    trends.delivery_stage_durations,
    trends.rolling_late_rate,
    trends.overdue_backlog,
    survival.delivery_survival,
    sellers.seller_late_ranking,
    sellers.route_delivery_times,
    sellers.seller_record_at_purchase,
    odds.late_odds_ratios,
    risk.late_delivery_classifier,
    calibration.late_model_calibration,
    evaluation.late_model_backtest,
    evaluation.late_model_selection,
    watchlist.open_order_watchlist,
    watchlist.late_risk_explanations,
    promises.delivery_promise_model,
)

BATCH_JOBS = {job.__name__: job for job in _JOBS}

# These jobs return the same rows they publish, so their results do not need to be written again.
SELF_PUBLISHING_JOBS = (
    reports.eda_summary,
    reports.quality_audit,
    store.feature_store,
    store.feature_store_export,
    updates.upsert_order_updates,
    order_history.order_state_history,
    watchlist.open_order_watchlist,
)
