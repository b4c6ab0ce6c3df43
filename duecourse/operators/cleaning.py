"""Deterministic deduplication and repair of a raw table, with audit reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, trim, when
from pyspark.sql.types import NumericType, StringType

from duecourse.operators.integrity import build_duplicate_filter
from duecourse.operators.joins import join_dimension, filter_by_keys
from duecourse.operators.reshape import explode_records, conform_to_schema
from duecourse.operators.skew import fits_broadcast, repeat_rows
from duecourse.sources.workspace import materialize

Preference = Callable[[str], str]
"""Maps a column name to SQL sort keys. The row that sorts first is kept."""
Repair = Callable[[Column], Column]


def present(column: str) -> str:
    """Prefer rows in which the column is not null."""
    return f"{column} IS NULL"


def smallest(column: str) -> str:
    """Prefer the smallest value, with nulls last."""
    return f"{column} IS NULL, {column} AS smallest_{column}"


def largest(column: str) -> str:
    """Prefer the largest number, with nulls last."""
    return f"{column} IS NULL, -{column}"


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for one table: deduplication key, survivorship rules and column repairs.

    Duplicates are ranked on raw values, because an imputed null would look like a real zero. Ties
    are broken by all columns in table order, so input order and exact duplicates have no effect.
    """

    id_column: str
    """A string id, compared after trimming spaces. Rows where it is null or empty are dropped."""
    number_column: str | None = None
    """A sequence number that forms a composite key with the id."""
    number_required: bool = False
    """Whether to drop rows with a null sequence number. Otherwise they form one key per id."""
    prefer: Mapping[str, Preference] = field(default_factory=dict)
    """Rules for ranking rows that share a key, in priority order."""
    repairs: Mapping[str, Repair] = field(default_factory=dict)
    """Column transformations applied to the surviving row. Other columns are unchanged."""

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a row in the cleaned table."""
        return [self.id_column, *([self.number_column] if self.number_column else [])]

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return one repaired row per key, preserving the raw table's columns and types."""
        return self.repair(self.survivors(raw_df))

    def settle(self, raw_df: DataFrame) -> DataFrame:
        """Return the result of :meth:`clean` for a stored table, resolving duplicates eagerly.

        Key hashes identify candidate duplicates, and only those rows are shuffled. The result scans
        the remaining rows and a scratch table of survivors, so it is valid while that table exists.
        """
        if fits_broadcast(raw_df):
            return self.clean(raw_df)
        duplicate_filter = build_duplicate_filter(self.keyed(raw_df), self.key)
        deduplicated_df = materialize(
            self.clean(duplicate_filter.passed(raw_df, self._clean_key()))
        )
        return self.repair_all(
            duplicate_filter.rejected(raw_df, self._clean_key())
        ).unionByName(deduplicated_df)

    def survivors(self, raw_df: DataFrame) -> DataFrame:
        """Return each key's surviving row as the struct ``raw``, with the key's ``row_count``.

        The row is selected with ``min``, which Spark aggregates map-side, so each task shuffles
        one row per key regardless of skew. The same aggregation works on a stream.
        """
        preferences = [prefer(name) for name, prefer in self.prefer.items()]
        sort_keys = ", ".join(
            preferences + [f"{name} IS NULL, {name}" for name in raw_df.columns]
        )
        survivor_fields = ", ".join(f"best.{name}" for name in raw_df.columns)
        return (
            raw_df.where(self._has_key())
            .groupBy(*self._clean_key())
            .agg(
                expr(f"min(struct({sort_keys})) AS best"), expr("count(*) AS row_count")
            )
            .selectExpr(*self.key, f"struct({survivor_fields}) AS raw", "row_count")
        )

    def repair(self, survivors_df: DataFrame) -> DataFrame:
        """Flatten the output of :meth:`survivors` and apply the column repairs."""
        schema = survivors_df.schema["raw"].dataType
        flattened_df = survivors_df.selectExpr(
            *[n if n in self.key else f"raw.{n}" for n in schema.names]
        )
        repaired_cols = {
            name: repair(col(name)) for name, repair in self.repairs.items()
        }
        return conform_to_schema(flattened_df.withColumns(repaired_cols), schema)

    def repair_all(self, raw_df: DataFrame) -> DataFrame:
        """Repair every row that has a valid key, without deduplicating."""
        return self.repair(self.keyed(raw_df))

    def rows_with_id(self, raw_df: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Return the unchanged raw rows whose trimmed id is in ``ids_df``, which must be distinct."""
        return filter_by_keys(self.keyed(raw_df), ids_df).select("raw.*")

    def keyed(self, raw_df: DataFrame) -> DataFrame:
        """Return rows with a valid key as the normalized key plus the original row in ``raw``."""
        raw_struct = expr("struct(*) AS raw")
        return raw_df.where(self._has_key()).select(*self._clean_key(), raw_struct)

    def rejects(self, raw_df: DataFrame) -> DataFrame:
        """Return every raw row that cleaning drops, unchanged, with a ``reason`` column.

        The reason is ``invalid_key``, ``exact_repeat`` (a copy of the survivor) or ``superseded``.
        """
        duplicates_df = self.survivors(raw_df).where(col("row_count") > 1)
        survivors_df = materialize(
            duplicates_df.select(*self.key, col("raw").alias("winner"))
        )
        variants_df = (
            self._rows_of(raw_df, survivors_df)
            .groupBy("raw", col("raw").eqNullSafe(col("winner")).alias("won"))
            .count()
        )
        dropped_df = variants_df.select(
            "raw.*",
            when(col("won"), "exact_repeat").otherwise("superseded").alias("reason"),
            (col("count") - col("won").cast("int")).alias("_copies"),
        )
        invalid_key_df = raw_df.where(~self._has_key()).withColumn(
            "reason", lit("invalid_key")
        )
        return invalid_key_df.unionByName(repeat_rows(dropped_df, "_copies"))

    def conflicts(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per key and ``column_name`` where duplicates have conflicting raw values.

        ``distinct_values`` counts null as a value, and ``row_count`` is the key's number of rows.
        """
        key_counts_df = (
            self.keyed(raw_df).groupBy(*self.key).agg(count("*").alias("row_count"))
        )
        duplicate_keys_df = materialize(key_counts_df.where(col("row_count") > 1))
        unpivot_expr = explode_records(
            {"column_name": name, "value": col(f"raw.{name}").cast("string")}
            for name in raw_df.columns
            if name not in self.key
        )
        return (
            self._rows_of(raw_df, duplicate_keys_df)
            .select(*self.key, "row_count", unpivot_expr)
            .distinct()
            .groupBy(*self.key, "column_name", "row_count")
            .agg(count("*").alias("distinct_values"))
            .where(col("distinct_values") > 1)
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        """Count the surviving values that were rewritten, nulled, imputed or floored, per column."""
        column_metrics = []
        for column in raw_df.schema.fields:
            before = col(f"raw.{column.name}")
            after = self._repaired(column.name)
            is_changed = before != after
            column_metrics.append(
                {
                    "column_name": column.name,
                    "kept_rows": count("*"),
                    "rewritten": count_if(
                        is_changed & isinstance(column.dataType, StringType)
                    ),
                    "nulled": count_if(before.isNotNull() & after.isNull()),
                    "imputed": count_if(before.isNull() & after.isNotNull()),
                    "floored": count_if(
                        is_changed & isinstance(column.dataType, NumericType)
                    ),
                }
            )
        return self.survivors(raw_df).select(explode_records(column_metrics))

    def _clean_key(self) -> list[Column | str]:
        return [trim(self.id_column).alias(self.id_column), *self.key[1:]]

    def _has_key(self) -> Column:
        has_id = expr(f"{self.id_column} IS NOT NULL AND trim({self.id_column}) != ''")
        return (
            has_id & isnotnull(self.number_column) if self.number_required else has_id
        )

    def _repaired(self, name: str) -> Column:
        if name in self.key:
            return col(name)
        value = col(f"raw.{name}")
        return self.repairs[name](value) if name in self.repairs else value

    def _rows_of(self, raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        keyed_df = self.keyed(raw_df)
        return join_dimension(
            keyed_df, lookup_df, self.key, nulls_match=True, census=keyed_df
        )
