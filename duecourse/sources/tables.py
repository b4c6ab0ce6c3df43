"""Versioned Parquet tables that support full overwrites, and upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct
from pyspark.sql.types import StructType

from duecourse.operators.joins import join_on, filter_by_keys, with_known_size
from duecourse.operators.reshape import empty_frame, union_all
from duecourse.sources.files import ClusterPath
from duecourse.sources.publication import VersionedDataset, Version
from duecourse.sources.workspace import PARQUET_CODEC

MAX_CHANGE_FOLDERS = 12
#: Changes are compacted into the base once they exceed both this size ratio and this many bytes.
MAX_CHANGE_SHARE = 0.25
MIN_FOLDED_BYTES = 16 << 20

_DELETED_COL = "_deleted"
_AGE_COL = "_age"

Validator = Callable[[DataFrame], object]


class Table:
    """A table stored as a base folder plus one change folder per merged batch.

    Merging writes only the changes, so a small batch does not rewrite a large table. Readers see
    the latest record for each key. Every write is atomic.
    """

    def __init__(self, root: ClusterPath, key: Sequence[str] = ()):
        self.root = root
        self.key = list(key)
        self._publication = VersionedDataset(root)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number. Published versions start at 1."""
        return self._publication.latest().number

    def properties(self) -> Mapping[str, Any]:
        """Return the metadata properties of the current version."""
        return self._publication.current().properties

    def has_batch(self, batch: int) -> bool:
        """Return whether the given batch ID has already been merged."""
        return batch <= self._publication.latest().properties.get("batch", -1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self._publication.current())

    def read_for(self, wanted: DataFrame) -> DataFrame:
        """Read the current rows matching ``wanted``, a DataFrame of distinct lookup values.

        Each folder is filtered before deduplicating by key. For a small lookup, only the matching
        rows are shuffled, regardless of the size of the table and its changes.
        """
        version = self._publication.current()
        wanted = with_known_size(wanted)
        matched_df = filter_by_keys(self._all_rows(version), wanted)
        if (
            set(wanted.columns) <= set(version.properties["key"])
            or len(version.folders) < 2
        ):
            return _drop_tombstones(_get_latest_records(version, matched_df))
        # A matching row may have been superseded by one that no longer matches.
        latest_df = self.read_for(
            matched_df.select(version.properties["key"]).distinct()
        )
        return filter_by_keys(with_known_size(latest_df), wanted)

    def read_where(self, condition: Column) -> DataFrame:
        """Read current rows matching a selective filter, shuffling only keys that ever matched."""
        version = self._publication.current()
        keys_df = (
            self._all_rows(version).where(condition).select(version.properties["key"])
        )
        return self.read_for(keys_df.distinct()).where(condition)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so readers need not wait for the first batch."""
        if not self.exists():
            self._publication.commit(
                Version(), [], {"schema": schema.jsonValue(), "key": self.key}
            )

    def replace(
        self, rows: DataFrame, check: Validator | None = None, **properties: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result.

        ``check`` validates the staged data before the commit and can raise to reject it.
        """
        previous = self._publication.latest()
        properties = {**properties, "schema": rows.schema.jsonValue(), "key": self.key}
        staged_version = Version(
            folders=[self._write(previous, rows)], properties=properties
        )
        staged_df = self._read(staged_version)
        if check:
            check(staged_df)
        self._publication.commit(previous, staged_version.folders, properties)
        return staged_df

    def merge(
        self,
        changes_df: DataFrame,
        delete_when: Column | None = None,
        check: Validator | None = None,
        **properties: Any,
    ) -> None:
        """Upsert one row per key, or delete the key where ``delete_when`` is true.

        If the properties include a ``batch`` ID, previously merged batches are skipped, making
        replays idempotent. ``check`` validates the staged changes, as in :meth:`replace`.
        """
        if "batch" in properties and self.has_batch(properties["batch"]):
            return
        previous = self._publication.current()
        is_deleted = (
            lit(False) if delete_when is None else coalesce(delete_when, lit(False))
        )
        changes_df = changes_df.select(
            *_get_schema(previous).names, is_deleted.alias(_DELETED_COL)
        )
        change_folder = self._write(previous, changes_df)
        if check:
            check(self._scan(previous, change_folder))
        properties = {**previous.properties, **properties}
        staged_version = Version(
            previous.number, [*previous.folders, change_folder], properties
        )
        self._publication.commit(previous, self._compacted(staged_version), properties)

    def compact(self) -> ClusterPath:
        """Compact the table into one folder readable by any Parquet reader, and return its path."""
        self.key = self.properties()["key"]
        self.replace(self.read(), **self.properties())
        return self._publication.current_folder()

    def _write(self, previous: Version, rows: DataFrame) -> str:
        folder = previous.next_folder()
        rows.write.parquet((self.root / folder).uri, compression=PARQUET_CODEC)
        return folder

    def _scan(self, version: Version, folder: str) -> DataFrame:
        schema = _get_schema(version).add(_DELETED_COL, "boolean")
        return self.root.spark.read.schema(schema).parquet((self.root / folder).uri)

    def _read(self, version: Version) -> DataFrame:
        if len(version.folders) < 2:
            return _drop_tombstones(self._all_rows(version))
        base_df = self._scan(version, version.folders[0])
        changes_df = self._newest_changes(version)
        key = version.properties["key"]
        unchanged_df = join_on(
            base_df, changes_df.select(*key), key, "left_anti", nulls_match=True
        )
        return _drop_tombstones(unchanged_df.unionByName(changes_df))

    def _all_rows(self, version: Version, skipped_folders: int = 0) -> DataFrame:
        """Read current rows, superseded rows and tombstones, tagged by folder age (0 is newest)."""
        scans = [
            self._scan(version, name)
            for name in reversed(version.folders[skipped_folders:])
        ]
        scans = scans or [
            empty_frame(
                self.root.spark, _get_schema(version).add(_DELETED_COL, "boolean")
            )
        ]
        return union_all(
            df.withColumn(_AGE_COL, lit(age)) for age, df in enumerate(scans)
        )

    def _newest_changes(self, version: Version) -> DataFrame:
        if len(version.folders) == 2:
            return self._scan(version, version.folders[1])
        return _get_latest_records(version, self._all_rows(version, skipped_folders=1))

    def _compacted(self, version: Version) -> Sequence[str]:
        """Limit read cost: compact large changes into the base, or many small ones together."""
        base_folder, *change_folders = version.folders
        changed_bytes = sum((self.root / folder).size() for folder in change_folders)
        exceeds_folder_limit = len(change_folders) > MAX_CHANGE_FOLDERS
        if not exceeds_folder_limit and changed_bytes <= MIN_FOLDED_BYTES:
            return version.folders
        if changed_bytes > MAX_CHANGE_SHARE * (self.root / base_folder).size():
            return [self._write(version, self._read(version))]
        if exceeds_folder_limit:
            return [base_folder, self._write(version, self._newest_changes(version))]
        return version.folders


class AppendLog(Table):
    """A table that appends each merged batch and leaves deduplication to readers.

    Each batch writes only its own rows. Compaction runs only when the folder limit is exceeded,
    and applies ``compact_fn`` to drop the rows that no reader needs.
    """

    def __init__(self, root: ClusterPath, compact_fn: Callable[[DataFrame], DataFrame]):
        super().__init__(root)
        self._condense = compact_fn

    def read_for(self, wanted: DataFrame) -> DataFrame:
        """Read all rows matching ``wanted``, a DataFrame of distinct lookup values."""
        return filter_by_keys(self.read(), with_known_size(wanted))

    def read_where(self, condition: Column) -> DataFrame:
        """Read all rows matching ``condition``."""
        return self.read().where(condition)

    def _read(self, version: Version) -> DataFrame:
        return _drop_tombstones(self._all_rows(version))

    def _compacted(self, version: Version) -> Sequence[str]:
        base_folder, *appended_folders = version.folders
        if len(appended_folders) <= MAX_CHANGE_FOLDERS:
            return version.folders
        appended_bytes = sum((self.root / folder).size() for folder in appended_folders)
        retained_folders = (
            []
            if appended_bytes > MAX_CHANGE_SHARE * (self.root / base_folder).size()
            else [base_folder]
        )
        compacted_df = self._condense(
            _drop_tombstones(
                self._all_rows(version, skipped_folders=len(retained_folders))
            )
        )
        return [*retained_folders, self._write(version, compacted_df)]


def _get_schema(version: Version) -> StructType:
    return StructType.fromJson(version.properties["schema"])


def _get_latest_records(version: Version, df: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the record from the most recent folder."""
    if len(version.folders) < 2:
        return df
    key = version.properties["key"]
    latest_record = min_by(struct(*df.drop(_AGE_COL, *key).columns), _AGE_COL).alias(
        "new"
    )
    return (
        df.groupBy(*key)
        .agg(latest_record)
        .select(*key, "new.*")
        .select(df.drop(_AGE_COL).columns)
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~coalesce(col(_DELETED_COL), lit(False))).drop(
        _DELETED_COL, _AGE_COL
    )
