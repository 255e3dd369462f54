"""The list of ready-made analyses, by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame

from spanwood.plans.scratch import run_with_cleanup

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """List a function in ``QUERIES``, and have it leave no scratch table that it is done with."""

    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        return run_with_cleanup(partial(function, *args, **kwargs))

    QUERIES[function.__name__] = run
    return run
