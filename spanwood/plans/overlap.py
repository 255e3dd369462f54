"""Run independent steps concurrently so that one job's straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently and return their results in order.

    Steps inherit the caller's job group and scratch scope. If one fails, its exception is raised
    after the others finish, so no writes are in progress when the caller cleans up.
    """
    # Each wrapper copies the job properties, which concurrent queries must not share.
    wrapped = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in wrapped]
    return [future.result() for future in futures]
