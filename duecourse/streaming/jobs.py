"""Read a landing folder as a stream and run jobs on it with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duecourse.session import SHUFFLE_PARTITIONS_SETTING, temporary_settings
from duecourse.sources.schemas import SCHEMAS
from duecourse.sources.tables import Table
from duecourse.sources.workspace import materialize, scratch_scope

# State is never evicted, so it must live on disk rather than on the executors' heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark silently skips files over a week older than the newest, which would drop backfills.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the raw table's declared schema.

    Files are read regardless of age, so the stream tracks the name of every file it has seen.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: an input stream, its target table and a micro-batch handler.

    On restart, Spark replays the unfinished batch with the same batch id. Each table records the
    last batch id it merged and skips replays, so no row is lost or double-counted. The checkpoint
    is stored in the target table's folder to keep the two in sync.
    """

    stream: DataFrame
    result: Table
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    stateful: bool = True
    """False if each batch is a plain file scan that is safe to recompute."""

    @classmethod
    def upserting(
        cls, aggregate: DataFrame, target: Table, mode: str = "update"
    ) -> StreamJob:
        """Create a job that upserts the changed rows of a streaming aggregation into ``target``."""
        target.create_if_absent(aggregate.schema)
        return cls(
            aggregate,
            target,
            lambda batch_df, batch_id: target.merge(batch_df, batch=batch_id),
            mode,
        )

    def start(
        self, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="5 minutes"``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first start. Every batch commits each state partition, so about one per core is best.
        """
        spark = self.stream.sparkSession
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions is not None:
            settings[SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.result.root / "_checkpoint").uri)
            .foreachBatch(self._process)
        )
        # A streaming query copies the session's settings when it starts.
        with temporary_settings(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input, stop the query and return the target table's contents."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be computed exactly once, no matter how often ``apply`` reads it.
        with scratch_scope():
            if self.stateful:
                batch_df = materialize(batch_df, self.stream.sparkSession)
            self.apply(batch_df, batch_id)
