"""Shared streaming infrastructure: a file source and exactly-once updates to versioned tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanwood.plans.scratch import materialize, scratch_scope
from spanwood.sources.versioned import VersionedTable

# State is unbounded without a watermark, so use RocksDB to let it exceed executor memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``input_path`` and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_path)


class StreamJob(ABC):
    """Merges a stream into versioned tables under ``output``, which also holds the checkpoint.

    Batch ``n`` reads version ``n`` of each table and commits version ``n + 1``. If the job fails
    between two commits, Spark replays the batch and only the missing commits are made. There is no
    watermark, so late data is never dropped.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Add optional streaming transformations, whose updated rows are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply the batch to ``version - 1`` of every table and commit it as ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def table(self, name: str, schema: str, *key: str) -> VersionedTable:
        """Return a versioned table under the job's output path. Upserts require a ``key``."""
        return VersionedTable(self.spark, f"{self.output}/{name}", schema, key)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing keywords to ``writeStream.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", f"{self.output}/progress")
        )
        with _with_default_conf(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_path: str, max_bytes_per_batch: int | None = None) -> None:
        """Process the files added under ``input_path`` since the last run, then stop."""
        stream = read_file_stream(
            self.spark, input_path, self.input_schema, max_bytes_per_batch
        )
        self.start(stream, availableNow=True).awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch to compute it only once, then read it back in the job's own session.
        with scratch_scope():
            materialized = materialize(batch)
            rows = self.spark.read.schema(batch.schema).parquet(
                materialized.folder.path
            )
            self.apply(rows, batch_id + 1)


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set, for a query started inside the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
