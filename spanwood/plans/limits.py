"""Session-level size thresholds for choosing join strategies. They do not affect query results."""

from __future__ import annotations

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.spanwood.taskRows"
BROADCAST_ROWS_KEY = "spark.spanwood.broadcastRows"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the in-memory row limit per task, assuming a few 64-bit values per row."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast row limit, assuming a few 64-bit values per row."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
