"""Truncate lineage with scratch tables that survive executor loss.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike an RDD
checkpoint, a Parquet table is compressed, supports column pruning and gives the optimizer accurate
size statistics. Row counts are collected during the write, so loops need no separate count jobs.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spanwood.sources.files import ManagedFolder, generate_unique_name

WRITE_OPTIONS = {
    # IDs and ranks use few of their 64 bits, so they need entropy coding to compress well.
    "compression": "zstd",
    # IDs are mostly distinct, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
    # A table's path is not exposed until the write completes, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_choosing_folder = threading.Lock()
_open_scope: ContextVar[list[SizedTable] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with a known row count, used to choose a plan without running a job.

    For a table written by ``materialize``, ``rows`` is exact and ``totals`` holds the metrics
    observed during the write. For a plan derived from such tables, ``rows`` is an upper bound.
    """

    df: DataFrame
    rows: int
    totals: dict[str, Any] = field(default_factory=dict)
    folder: ManagedFolder | None = None

    def discard(self) -> None:
        """Delete the table's files if this run wrote them."""
        if self.folder:
            self.folder.delete()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    Only a local session may leave it unset. In that case, fall back to a temporary directory that
    is deleted with its contents on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_temporary_folder().name}"


@cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    folder = tempfile.TemporaryDirectory(prefix="spanwood-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for use as a default output location."""
    return f"{get_shared_folder(spark)}/spanwood-output/{generate_unique_name(label)}"


def _get_application_folder(spark: SparkSession) -> str:
    with _choosing_folder:
        shared_folder = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_folder)
        if key not in _application_folders:
            _application_folders[key] = ManagedFolder(
                spark, shared_folder, "spanwood-scratch"
            )
            _application_folders[key].delete_on_exit()
        return _application_folders[key].path


def materialize(df: DataFrame, keep_in: str | None = None, **totals: str) -> SizedTable:
    """Write ``df`` to Parquet and read it back to truncate its lineage.

    ``totals`` are SQL aggregates, evaluated during the write. The table is deleted when the
    enclosing ``scratch_scope`` or the application ends, unless ``keep_in`` specifies a folder in
    which to store it permanently.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, keep_in or _get_application_folder(spark), "table")
    observation = Observation()
    agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in totals.items()]
    observed_df = df.observe(observation, F.expr("count(1) AS _rows"), *agg_exprs)
    observed_df.write.options(**WRITE_OPTIONS).parquet(folder.path)
    metrics = dict(observation.get)
    row_count = metrics.pop("_rows")
    table = SizedTable(
        spark.read.schema(df.schema).parquet(folder.path), row_count, metrics, folder
    )
    scope = _open_scope.get()
    if scope is not None and not keep_in:
        scope.append(table)
    return table


def ensure_materialized(table: SizedTable, keep_in: str | None = None) -> SizedTable:
    """Materialize ``table`` if it is not on disk or ``keep_in`` is set, preserving its totals."""
    if table.folder and not keep_in:
        return table
    return replace(materialize(table.df, keep_in), totals=table.totals)


@contextmanager
def scratch_scope(keep: bool = False) -> Iterator[list[SizedTable]]:
    """Track the scratch tables created inside the block and delete them on exit.

    If ``keep`` is set and the block succeeds, the tables still tracked are retained and transferred
    to the enclosing scope, if any.
    """
    scratch_tables: list[SizedTable] = []
    parent_scope = _open_scope.get()
    token = _open_scope.set(scratch_tables)
    should_retain = False
    try:
        yield scratch_tables
        should_retain = keep
    finally:
        _open_scope.reset(token)
        if not should_retain:
            for table in scratch_tables:
                table.discard()
        elif parent_scope is not None:
            parent_scope.extend(scratch_tables)


def run_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Call ``compute``, then delete the scratch tables that its result does not read."""
    with scratch_scope(keep=True) as scratch_tables:
        result = compute()
        input_folders = (
            {file.rsplit("/", 2)[-2] for file in result.inputFiles()}
            if scratch_tables
            else set()
        )
        for table in scratch_tables:
            if table.folder.name not in input_folders:
                table.discard()
        scratch_tables[:] = [
            table for table in scratch_tables if table.folder.name in input_folders
        ]
    return result
