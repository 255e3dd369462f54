"""Corpus results stay the same when shuffle output vanishes mid-run, as with a lost executor."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from tests.llm.test_pipeline import QUERIES
from tests.test_lost_executors import losing_shuffle_output, get_retried_stages


def test_every_query_gives_the_same_rows_after_retried_stages(spark, sample_tables):
    def rows_of(query) -> Counter:
        return Counter(query(spark, sample_tables).collect())

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        undisturbed = list(pool.map(rows_of, QUERIES))
    # One at a time: a loss hits all running jobs, and Spark gives a stage up after four.
    with losing_shuffle_output(spark) as jobs:
        for query, rows in zip(QUERIES, undisturbed):
            assert rows and rows_of(query) == rows, query.__name__
    assert get_retried_stages(spark, jobs)
