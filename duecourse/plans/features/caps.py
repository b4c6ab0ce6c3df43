"""Outlier caps that keep mistyped and extreme amounts from dominating an order's value.

Fitting is separate from clipping, so that caps can be fitted on one set of items, stored with a
table or a model, and applied to other items.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from duecourse.functions.amounts import clip_upper, null_to_zero
from duecourse.operators.quantiles import exact_quantiles
from duecourse.operators.reshape import explode_records
from duecourse.operators.sketches import quantile_estimates
from duecourse.plans.cleaning.tables import clean_order_items
from duecourse.sources.workspace import materialize

AMOUNT_COLUMNS = ("price", "freight_value")
CAP_QUANTILE = 0.99
CAP_RANK_ERROR = 0.001
# A percentile of two-decimal amounts has at most four decimal places.
CAP_TYPE = "decimal(16,4)"


@dataclass(frozen=True)
class Caps:
    """Upper bounds for an item's price and freight. A cap of None disables clipping."""

    price: Decimal | None = None
    freight: Decimal | None = None

    @classmethod
    def fit(cls, items: DataFrame) -> Caps:
        """Fit caps at the exact 99th percentiles of item price and freight."""
        return cls.from_table(fit_caps(items))

    @classmethod
    def from_table(cls, caps_df: DataFrame) -> Caps:
        """Load caps from the single-row DataFrame returned by :func:`fit_caps`."""
        return cls(*caps_df.select("price_cap", "freight_cap").first())

    @classmethod
    def from_json(cls, payload: Mapping[str, str | None]) -> Caps:
        """Deserialize caps from the output of :meth:`to_json`."""
        return cls(
            **{
                name: None if cap is None else Decimal(cap)
                for name, cap in payload.items()
            }
        )

    def to_json(self) -> dict[str, str | None]:
        """Serialize the caps as exact decimal strings, for storage with a table or model."""
        return {
            name: None if cap is None else str(cap)
            for name, cap in asdict(self).items()
        }

    def by_column(self) -> dict[str, Decimal | None]:
        """Return the caps keyed by amount column name."""
        return dict(zip(AMOUNT_COLUMNS, (self.price, self.freight)))

    def apply(self, items: DataFrame) -> DataFrame:
        """Add ``price_capped`` and ``freight_capped``. Outliers are clipped, never dropped."""
        return items.withColumns(
            {
                "price_capped": clip_upper(col("price"), self.price).cast(CAP_TYPE),
                "freight_capped": clip_upper(col("freight_value"), self.freight).cast(
                    CAP_TYPE
                ),
            }
        )

    def clips(self, column_name: str) -> Column:
        """Return whether an amount column strictly exceeds its cap, or null if it has no cap."""
        return col(column_name) > lit(self.by_column()[column_name])

    def excess(self, items: DataFrame) -> DataFrame:
        """Return items that exceed a cap, with each amount replaced by its excess over the cap."""
        caps = self.by_column()
        excess_cols = {
            name: col(name) - clip_upper(col(name), caps[name])
            for name in AMOUNT_COLUMNS
        }
        return items.where(
            self.clips("price") | self.clips("freight_value")
        ).withColumns(excess_cols)


def fit_caps(items: DataFrame) -> DataFrame:
    """Return one row with ``item_count`` (priced items), ``price_cap`` and ``freight_cap``."""
    is_price = col("column_name") == "price"
    return exact_quantiles(items, AMOUNT_COLUMNS, cap=CAP_QUANTILE).agg(
        null_to_zero(F.max(when(is_price, col("value_count")))).alias("item_count"),
        F.max(when(is_price, col("cap"))).cast(CAP_TYPE).alias("price_cap"),
        F.max(when(~is_price, col("cap"))).cast(CAP_TYPE).alias("freight_cap"),
    )


def price_caps(spark: SparkSession, source: str) -> DataFrame:
    """Fit the feature table's exact caps on all clean items, without filtering by order."""
    return fit_caps(clean_order_items(spark, source))


def approx_price_caps(spark: SparkSession, source: str) -> DataFrame:
    """Estimate both caps from a quantile sketch, with exact counts of the items each would clip."""
    amounts = materialize(clean_order_items(spark, source).select(*AMOUNT_COLUMNS))
    quantiles = quantile_estimates(amounts, [round(100 * CAP_QUANTILE)], CAP_RANK_ERROR)
    caps_by_column = dict(
        quantiles.select("column_name", col("estimate").cast(CAP_TYPE)).collect()
    )
    approx_caps = Caps(*map(caps_by_column.get, AMOUNT_COLUMNS))
    return amounts.select(
        explode_records(
            {
                "column_name": name,
                "item_count": count("*"),
                "cap_estimate": lit(cap).cast(CAP_TYPE),
                "clipped_items": count_if(approx_caps.clips(name)),
            }
            for name, cap in approx_caps.by_column().items()
        )
    )
