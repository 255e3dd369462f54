"""Spark session configuration and cleanup shared by corpus jobs."""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from spanwood.plans.scratch import run_with_cleanup

# Arrow batches sent to Python have several off-heap copies, and text data fills them to the limit.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def corpus_job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a Spark job to clean up all scratch tables except those its result reads.

    Arrow batches are capped at ``BATCH_BYTES`` unless the session already sets a limit. The setting
    is not restored, because the result is evaluated lazily after the function returns.
    """

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
        return run_with_cleanup(partial(function, spark, *args, **kwargs))

    return wrapper


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection, as Spark only then removes unused shuffle files."""
    gc.collect()
    spark._jvm.System.gc()
