from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from spanwood.plans import limits
from spanwood.plans.latency import LOW_LATENCY_CONF
from tests import made_up

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=LOW_LATENCY_CONF)
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def largest_tables() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    overridden_keys = set()

    def set_conf(overrides: dict[str, object]) -> None:
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(settings):
    """Force large-table query plans on small inputs: many partitions, salting, no broadcasts."""
    settings(
        {
            limits.TASK_ROWS_KEY: 40,
            limits.BROADCAST_ROWS_KEY: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        }
    )


@pytest.fixture
def side_by_side(request):
    """Return a function that runs a check with the test's parameters and propagates exceptions.

    A query on small tables uses only about one core, so the first parametrized case runs the
    check for all selected cases concurrently, and later cases just fetch their results.
    """

    def run(check: Callable[..., None]) -> None:
        if OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[OUTCOME_KEY] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[OUTCOME_KEY].result()

    return run
