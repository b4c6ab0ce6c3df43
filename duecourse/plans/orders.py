"""Shared order filters and label definitions, based on order status and timestamps.

The cohorts differ intentionally. The audit evaluates raw rows and does not require a purchase
timestamp, while the label applies only to clean orders with a complete timeline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from duecourse.functions.amounts import safe_divide
from duecourse.functions.text import lower_or_null

STATUS_COL = "order_status"
PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
LABEL_COL = "is_late_delivery"

ABANDONED_STATUSES = ("canceled", "unavailable")


def is_late() -> Column:
    """Return whether delivery was strictly after the estimate, or null if either value is null."""
    return col(DELIVERED) > col(ESTIMATED_DELIVERY_COL)


def is_raw_status_delivered() -> Column:
    """Return whether the raw status is ``delivered``, ignoring case and padding."""
    return lower_or_null(col(STATUS_COL)) == "delivered"


def in_raw_cohort() -> Column:
    """Return whether a raw order is delivered and has both actual and estimated delivery dates."""
    return (
        is_raw_status_delivered()
        & col(DELIVERED).isNotNull()
        & col(ESTIMATED_DELIVERY_COL).isNotNull()
    )


def has_status(*statuses: str) -> Column:
    """Return whether a clean order has one of the given statuses. A null status yields false."""
    return col(STATUS_COL).isNotNull() & col(STATUS_COL).isin(*statuses)


def has_delivery_estimate() -> Column:
    """Return whether the purchase timestamp and estimated delivery date are both non-null."""
    return col(PURCHASED_AT_COL).isNotNull() & col(ESTIMATED_DELIVERY_COL).isNotNull()


def has_outcome() -> Column:
    """Return whether a clean order can be labelled. Others are excluded, not counted as on time."""
    return (
        has_status("delivered") & has_delivery_estimate() & col(DELIVERED).isNotNull()
    )


def is_open() -> Column:
    """Return whether a clean order has a delivery estimate and is still awaiting delivery."""
    is_closed = (
        has_status("delivered", *ABANDONED_STATUSES) | col(DELIVERED).isNotNull()
    )
    return has_delivery_estimate() & ~is_closed


def late_label() -> Column:
    """Return a clean order's label: 1 if late, 0 if on time, or null if it has no outcome."""
    return when(has_outcome(), is_late().cast("int"))


def outcome_known_at() -> Column:
    """Return when a labelled order's outcome became known: the later of purchase and delivery."""
    return greatest(PURCHASED_AT_COL, DELIVERED)


def late_rate_aggregates() -> list[Column]:
    """Return ``order_count``, ``late_orders`` and ``late_rate`` aggregates for labelled orders."""
    return [
        count("*").alias("order_count"),
        F.sum(LABEL_COL).alias("late_orders"),
        safe_divide(F.sum(LABEL_COL), count("*")).alias("late_rate"),
    ]
